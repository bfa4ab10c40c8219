"""Helpers for building, writing and reading small Parquet test tables without Spark."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewarden.schema import logs
from tablewarden.schema.hostel import HOSTEL_TABLES
from tablewarden.schema.model import Field, Table
from tablewarden.schema.registry import REGISTRY_TABLES

Rows = Sequence[tuple | dict]

LINEITEM = Table(
    "lineitem", (Field("l_orderkey", "bigint"), Field("l_linenumber", "int")), key=()
)
TABLES = (
    *(
        *HOSTEL_TABLES,
        *REGISTRY_TABLES,
        LINEITEM,
        logs.DELIVERED_FILES,
        logs.IMPORT_LINES,
        logs.ACCOUNT_ENTRIES,
    ),
    *(logs.CHANGE_LOG, logs.DESK_LOG, logs.ACCESS_LOG, logs.ACCESS_EVENTS),
)
NOON = datetime(2026, 6, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path: Path, table: Table, rows: Rows) -> None:
    """Write rows to a single Parquet file.

    Each row is a dict or a tuple of the leading columns. Omitted columns are null.
    """
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_database(data_dir: Path, rows_by_table: Mapping[str, Rows]) -> str:
    """Write every known table to `data_dir`. Tables missing from `rows_by_table` are empty."""
    for table in TABLES:
        write_table(
            data_dir / f"{table.name}.parquet" / "0.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read a plain Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_booking_line(
    line_id: int, booking_id: int | None, price: str = "10", **overrides: object
) -> dict:
    """Build a booking line, defaulting to a quantity of 1 and no discount."""
    return {
        "line_id": line_id,
        "booking_id": booking_id,
        "account_no": 0,
        "quantity": 1,
        "price": Decimal(price),
        "discount_pct": Decimal(0),
        "staff_id": 0,
        "created_at": NOON,
        "service_text": "",
        **overrides,
    }


def make_change(seq: int, target_table: str, op: str, **overrides: object) -> dict:
    """Build a log row, defaulting to a committed single-statement transaction."""
    defaults = {
        "seq": seq,
        "txn_id": seq,
        "outcome": "commit",
        "logged_at": NOON,
        "received_at": NOON,
    }
    return {**defaults, "target_table": target_table, "op": op, **overrides}


def make_import_lines(**lines_by_table: Sequence[str | None]) -> list[tuple]:
    """Build `import_lines` rows for one file per table: a header followed by the given lines."""
    lines = [
        (f"{name}.csv", name, line_number, text)
        for name, data_lines in lines_by_table.items()
        for line_number, text in enumerate(["header", *data_lines], start=1)
    ]
    return [(raw_id, *rest) for raw_id, rest in enumerate(lines, start=1)]
