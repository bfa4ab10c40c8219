"""Parse a table's import lines once and split them into valid rows and rejects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tablewarden.frames import run_concurrently, union_all
from tablewarden.functions.secrets import HASHED_ON_LOAD, hash_plaintext, is_plaintext
from tablewarden.operators.dedup import get_first_per_key
from tablewarden.schema.logs import IMPORT_LINES
from tablewarden.schema.model import Rule, Table
from tablewarden.schema.registry import REGISTRY_TABLES
from tablewarden.sources.delimited import COMMA_CRLF, SEMICOLON, Dialect, parse_lines
from tablewarden.sources.folder import Folder
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore
from tablewarden.sources.text_files import read_lines

REJECT_COLUMNS = [
    "raw_id",
    "file_name",
    "line_no",
    "target_table",
    "reason",
    "column_name",
]


def get_dialect(table: Table) -> Dialect:
    """Return the CSV dialect of a table's files."""
    return COMMA_CRLF if table in REGISTRY_TABLES else SEMICOLON


def get_table_lines(import_lines: DataFrame, target_table: str) -> DataFrame:
    """Return the import lines for a table, excluding the header of each file."""
    return import_lines.where(f"target_table = '{target_table}' AND line_no != 1")


@dataclass(frozen=True)
class ParsedBatch:
    """Parsed and materialized lines. Each is in exactly one of `rows` and `malformed`."""

    table: Table
    parsed: DataFrame

    @classmethod
    def from_lines(
        cls, lines: DataFrame, table: Table, rules: Sequence[Rule] = ()
    ) -> ParsedBatch:
        """Parse the `line_text` column. Lines that violate any of `rules` are marked malformed.

        Plaintext secrets are hashed before being stored, and their rows flagged `hashed_on_load`.
        """
        parsed = parse_lines(lines.drop("line_bytes"), table, get_dialect(table))
        reject_reasons = (when(expr(rule.broken_when), rule.name) for rule in rules)
        column_exprs = {"reason": coalesce("reason", *reject_reasons)}
        # Retain the raw text only for malformed lines, and never if it may contain a password.
        retain_text = column_exprs["reason"].isNotNull()
        if secret_columns := [field.name for field in table.fields if field.secret]:
            retain_text = lit(False)
            column_exprs[HASHED_ON_LOAD] = reduce(
                or_, map(is_plaintext, secret_columns)
            )
            column_exprs |= {name: hash_plaintext(name) for name in secret_columns}
        column_exprs["line_text"] = when(retain_text, col("line_text"))
        return cls(table, materialize(parsed.withColumns(column_exprs)))

    @classmethod
    def from_files(
        cls, folder: Folder, table: Table, rules: Sequence[Rule] = ()
    ) -> ParsedBatch:
        """Parse a folder of UTF-8 files, skipping the header of each."""

        def parse_and_materialize(lines: DataFrame) -> DataFrame:
            return cls.from_lines(lines, table, rules).parsed

        return cls(
            table,
            read_lines(folder.spark, folder.path, parse_and_materialize).where(
                "line_no > 1"
            ),
        )

    @classmethod
    def delivered(cls, db: TableStore, table: Table) -> ParsedBatch:
        """Parse the table's lines from `import_lines`."""
        return cls.from_lines(get_table_lines(db.read(IMPORT_LINES), table.name), table)

    @property
    def rows(self) -> DataFrame:
        """The well-formed lines as typed rows, including their source location columns."""
        return self.parsed.where("reason IS NULL").drop(
            "line_text", "reason", "column_name"
        )

    @property
    def malformed(self) -> DataFrame:
        """The malformed lines, with their source location, `reason` and `column_name`."""
        return self.parsed.where("reason IS NOT NULL").drop(*self.table.columns)

    def first_rows(self) -> DataFrame:
        """Deduplicate the valid rows by primary key, keeping the first row for each id."""
        rows = self.rows.drop("file_name", "target_table", "line_no")
        return get_first_per_key(rows, self.table.key, "raw_id").drop("raw_id")


def parse_batches(db: TableStore, tables: Sequence[Table]) -> list[ParsedBatch]:
    """Parse the import lines for several tables concurrently."""
    return run_concurrently(
        db.spark, lambda table: ParsedBatch.delivered(db, table), tables
    )


def rejected_lines(batches: Sequence[ParsedBatch]) -> DataFrame:
    """Return the lines rejected as malformed or for a duplicate primary key (`repeated_key`)."""
    lines = union_all(
        batch.parsed.selectExpr(*REJECT_COLUMNS, "line_text", f"{batch.table.id} AS id")
        for batch in batches
    )
    valid = lines.where("reason IS NULL")
    first_raw_ids = valid.groupBy("target_table", "id").agg(
        F.min("raw_id").alias("raw_id")
    )
    # Join on the unique raw_id to avoid skew from heavily duplicated ids.
    duplicates = valid.join(first_raw_ids, "raw_id", "left_anti").withColumn(
        "reason", lit("repeated_key")
    )
    return lines.where("reason IS NOT NULL").unionByName(duplicates).drop("id")
