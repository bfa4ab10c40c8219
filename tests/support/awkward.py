"""Generate edge-case test data that satisfies the declared schema but is otherwise adversarial.

All names, passwords and corrupted lines are synthetic. IDs are drawn from small ranges to
produce orphaned foreign keys, duplicate keys and multiple changes to the same rows.
"""

import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tablewarden.schema.hostel import GUESTS, HOSTEL_TABLES
from tablewarden.schema.logs import ACCESS_LOG, ACCOUNT_ENTRIES, CHANGE_LOG, DESK_LOG
from tablewarden.schema.model import Field, Table
from tablewarden.schema.registry import REGISTRY_TABLES

NAMES = [
    *(
        "Müller",
        "MÜLLER",
        "Mueller",
        "Muller ",
        " Müller",
        unicodedata.normalize("NFD", "Müller"),
    ),
    *(
        "Straße",
        "Strasse",
        "Strase",
        "Ölmer",
        "OLMER",
        "Oelmer",
        "Kolmau",
        "Öl",
        "van Ölst",
    ),
    *("O'Neil", "Ørsted", "Зорина", "зорина", "セト", "", "  "),
]
SPECIAL_STRINGS = [
    *(
        'say "hi"; ok',
        '"',
        "a,b",
        "C:\\new\\",
        "\\N",
        "two\nlines",
        "cr\r",
        "crlf\r\nend",
        "\ttab",
    ),
    *(" padded ", "50%0A", "#1", "🎲", "NULL", "", '"x' * 3000),
]
SECRETS = [
    "",
    "   ",
    "sesame",
    "Sesame",
    "sesame ",
    "ä" * 31,
    "ä" * 32,
    "x" * 63,
    "0f" * 32,
]
TIMESTAMPS = [
    *(datetime(1, 1, 1), datetime(1582, 10, 10), datetime(2018, 11, 4, 0, 30)),
    *(
        datetime(2023, 1, 1),
        datetime(2024, 1, 1),
        datetime(2024, 2, 29, 14),
        datetime(2025, 7, 4),
    ),
    *(
        datetime(2025, 12, 31, 23, 59, 59, 999999),
        datetime(2026, 1, 1),
        datetime(2026, 6, 1),
    ),
    *(datetime(2026, 6, 1, 9), datetime(2026, 6, 30, 23, 59), datetime(2026, 7, 1)),
    *(datetime(2026, 12, 31), datetime(2026, 12, 31, 0, 0, 0, 1), datetime(9999, 1, 1)),
]
MALFORMED_FIELDS = [
    *(
        "+5",
        " 5",
        "5 ",
        "1e3",
        "1.",
        ".5",
        "1.234",
        "٣",
        "300",
        "-0",
        "007",
        "1.5",
        "9" * 19,
        '""',
    ),
    *(
        "2026-02-30",
        "0000-01-01",
        "2026-1-1",
        "2026-01-01",
        "2026-01-01 24:00:00",
        '"\\N"',
        "",
    ),
    *(
        "2026-01-01T10:00:00",
        "2026-01-01 10:00:60",
        "2026-01-01 10:00:00.5",
        'a"b',
        '"a"b',
        '"a',
    ),
]


def _parse_decimals(values: str) -> list[Decimal]:
    return [Decimal(value) for value in values.split()]


_VALUES_BY_COLUMN = {
    "country_id": range(-1, 9),
    "service_id": range(0, 9),
    "guest_id": range(0, 90),
    "staff_id": range(0, 26),
    "booking_id": [7] * 40 + list(range(-2, 130)),
    "new_booking_id": [7] * 20 + list(range(-2, 150)),
    "line_id": range(1, 600),
    "person_id": [2569] * 6 + list(range(0, 200)),
    "address_id": range(0, 110),
    "account_id": [1] * 8 + list(range(0, 25)),
    "payee_id": [1] * 8 + list(range(0, 28)),
    "country_name": ["Ésland", "ESLAND ", "Norvia", "Sudria"],
    "login_name": NAMES,
    "last_name": NAMES * 3 + SPECIAL_STRINGS,
    "service_text": NAMES[:6] + SPECIAL_STRINGS,
    "lang": ["de", "DE ", "fr", "dé", " de", "en"],
    "email": [
        "a@b.c",
        "a@b.c",
        "@.",
        "a.b@c",
        "",
        "plain",
        "a@b\n.c",
        "x" * 252 + "@b.c",
    ],
    "street": ["Hofstraße", "HOFSTRASSE ", " Hofstraße", ""],
    "house_no": ["1", "1 ", "1a", "🎲" * 10, "1" * 11],
    "postcode": ["0123", "0123", " 0123", "123"],
    "city": ["Köln", "Koln"],
    "state_code": ["NW", "nw"],
    "secret_value": SECRETS,
    "old_secret": SECRETS[:4],
    "new_secret": SECRETS[:4],
    "quantity": [1] * 20 + [0, 2, 3, 3, -1, 2**31 - 1],
    "price": _parse_decimals(
        "0 0.01 0.05 9.5 9.5 22 22 75 100 100.01 250 250 -0.01 -10 99999999.99"
    ),
    "discount_pct": _parse_decimals(
        "0 0 0 0 0.1 50 50 99.99 100 100.01 -0.01 -99.99 -100 -999.99"
    ),
    "balance": _parse_decimals("0 10 50 100 100 -5 99999999.99"),
    "amount": _parse_decimals("0 -1 0.01 10 10 40 50 60 100 99999999.99"),
    "outcome": ["commit"] * 14 + ["rollback", "COMMIT"],
    "logged_at": [
        datetime(2026, 6, 8, 14) + timedelta(hours=h) for h in range(-40, 40, 4)
    ],
    "verb": ["grant"] * 3
    + ["request"] * 4
    + ["revoke", "add_role", "add_role", "default_role"],
    "principal": ["front_desk", "management", "Ann", *(f"user_{n}" for n in range(9))],
    "role_name": ["front_desk", "front_desk", "management", "user_1"],
    "privilege": ["SELECT"] * 5 + ["UPDATE", "DELETE", "DROP", "ALL", "select"],
    "db_name": ["hostel"] * 6 + ["registry", "*", "other"],
    "object_name": ["staff"] * 5 + ["guests", "persons", "missing", "*"],
    "column_names": [
        *([], ["first_name"], ["last_name"], ["first_name", "last_name", "first_name"]),
        *(["staff_id", None], [None], ["*"], ["email"], ["login_name", "staff_id"]),
    ],
}
_VALUES_BY_TYPE = {
    "string": NAMES + SPECIAL_STRINGS,
    "timestamp_ntz": TIMESTAMPS,
    "date": [date(1000, 1, 1), date(1000, 1, 1), date(2025, 5, 5)],
    "tinyint": [1, 1, 0, 0, -1, 2],
    "int": range(3),
    "bigint": range(3),
}
_STATEMENTS = (
    [
        ("bookings", op)
        for op in ("insert", "update", "update", "delete", "rekey", "rekey")
    ]
    * 6
    + [("staff", op) for op in ("insert", "update", "update", "update", "delete")] * 4
    + [
        ("guests", "delete"),
        ("guests", "update"),
        ("bookings", "UPDATE"),
        ("other", "delete"),
    ]
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every table. The output is deterministic for a given seed."""
    rng = Random(seed)
    row_counts = dict(zip(HOSTEL_TABLES, (8, 6, 75, 18, 110, 300), strict=True))
    tables = {
        table.name: _generate_keyed_rows(rng, table, row_count)
        for table, row_count in row_counts.items()
    }
    for table in REGISTRY_TABLES:
        tables[table.name] = _with_duplicates(
            rng, [_generate_row(rng, table) for _ in range(140)]
        )
    entries = [
        _generate_row(
            rng, ACCOUNT_ENTRIES, seq=seq, op=rng.choice(["upsert"] + ["transfer"] * 4)
        )
        for seq in range(-5, 400)
    ]
    return {
        **tables,
        "import_lines": _generate_import_lines(rng),
        "change_log": _with_duplicates(rng, _generate_change_log(rng)),
        "account_entries": _with_duplicates(rng, entries),
        "access_log": [_generate_row(rng, ACCESS_LOG, seq=seq) for seq in range(400)],
        "lineitem": [
            (rng.randrange(9), rng.choice([None, *range(6)])) for _ in range(50)
        ],
        "desk_log": _with_duplicates(rng, _generate_desk_log(rng)),
        "access_events": [_generate_access_event(rng, seq) for seq in range(300)],
    }


def _value(rng: Random, field: Field) -> object:
    if not field.required and rng.random() < 0.08:
        return None
    return rng.choice(_VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[field.type])


def _generate_row(rng: Random, table: Table, **overrides: object) -> dict:
    return {field.name: _value(rng, field) for field in table.fields} | overrides


def _generate_keyed_rows(rng: Random, table: Table, row_count: int) -> list[dict]:
    ids = rng.sample(sorted(set(_VALUES_BY_COLUMN[table.id])), row_count)
    return [_generate_row(rng, table, **{table.id: key}) for key in ids]


def _with_duplicates(rng: Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def _generate_change_log(rng: Random) -> list[dict]:
    statements = rng.choices(_STATEMENTS, k=700)
    statements[350:350] = [("countries", "delete"), ("services", "delete")] * 2
    return [
        _generate_row(
            rng,
            CHANGE_LOG,
            seq=10 * index - 50,
            txn_id=index + rng.randrange(3),
            target_table=table,
            op=op,
            login_name=rng.choice([None, "ann", "ann", "ann", "Ann"]),
        )
        for index, (table, op) in enumerate(statements)
    ]


def _generate_desk_log(rng: Random) -> list[dict]:
    """Generate rows with mostly valid amounts and few line IDs, so many statements apply to the same lines."""
    return [
        _generate_row(
            rng,
            DESK_LOG,
            seq=4 * index - 50,
            target_table=rng.choice(["booking_lines"] * 7 + ["guests", "bookings"]),
            op=rng.choice(["insert", "insert", "update", "update", "delete", "rekey"]),
            line_id=rng.choice([None, *range(60)]),
            discount_pct=rng.choice(
                [None, *_parse_decimals("0 0 0 0 0 0 0 50 100 100.01")]
            ),
        )
        for index in range(1700)
    ]


def _generate_access_event(rng: Random, seq: int) -> dict:
    object_names = [
        "booking_overview",
        "top_services",
        "month_detail",
        "booking_net",
        "*",
        None,
    ]
    privilege = rng.choice(["SELECT", "EXECUTE", "ALL", "DROP"])
    object_name = rng.choice(object_names)
    return _generate_row(
        rng, ACCESS_LOG, seq=seq, object_name=object_name, privilege=privilege
    )


def _generate_import_lines(rng: Random) -> list[tuple]:
    lines = []
    targets = [(table.name, table) for table in (*HOSTEL_TABLES, *REGISTRY_TABLES)] + [
        ("legacy_guests", GUESTS)
    ]
    for target, table in targets:
        texts = _with_duplicates(
            rng, [_generate_line_text(rng, table) for _ in range(140)]
        )
        for line_number, text in enumerate(texts, start=1):
            as_bytes = target == "legacy_guests" and text is not None
            content = (
                (None, text.encode("latin-1", "replace")) if as_bytes else (text, None)
            )
            lines.append((f"{target}.csv", target, line_number, *content))
    return [
        (raw_id, *rest) for raw_id, rest in enumerate(rng.sample(lines, len(lines)), -9)
    ]


def _generate_line_text(rng: Random, table: Table) -> str | None:
    separator, line_ending = (",", "\r") if table in REGISTRY_TABLES else (";", "")
    fields = [_format_field(rng, value) for value in _generate_row(rng, table).values()]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
    text = separator.join(fields)
    corrupted_lines = [
        None,
        "",
        text[: len(text) // 2],
        text + separator,
        text + "\r",
        text + "\r\r",
        text,
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.12 else text + line_ending


def _format_field(rng: Random, value: object) -> str:
    if value is None:
        return rng.choice(["", "\\N", '"\\N"'])
    text = str(value)
    needs_quotes = not text or any(char in text for char in '";,')
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.5
        else text
    )
