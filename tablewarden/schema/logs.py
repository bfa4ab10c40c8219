"""Schemas of ingested files and logs, and of the accounts table derived from account entries."""

from dataclasses import replace

from tablewarden.schema.hostel import BOOKING_LINES, GUESTS
from tablewarden.schema.model import Field, Table

# One row per delivered file, with its raw content.
DELIVERED_FILES = Table(
    "delivered_files",
    (
        Field("file_id", "bigint", required=True),
        Field("delivery_no", "int", required=True),
        Field("target_table", "string", required=True),
        Field("file_name", "string", required=True),
        Field("content", "binary"),
    ),
    key=("file_id",),
)

# One row per line of a delivered file. `raw_id` gives the ingestion order, and line 1 is the
# header. Files in a legacy encoding populate `line_bytes` instead of `line_text`.
IMPORT_LINES = Table(
    "import_lines",
    (
        Field("raw_id", "bigint", required=True),
        Field("file_name", "string", required=True),
        Field("target_table", "string", required=True),
        Field("line_no", "bigint", required=True),
        Field("line_text", "string"),
        Field("line_bytes", "binary"),
    ),
    key=("raw_id",),
)

_STATEMENT_FIELDS = (
    Field("seq", "bigint", required=True),
    Field("txn_id", "bigint", required=True),
    Field("outcome", "string"),
    Field("logged_at", "timestamp_ntz", required=True),
    Field("received_at", "timestamp_ntz", required=True),
    Field("target_table", "string", required=True),
    Field("op", "string", required=True),
)

# Row-level changes to the hostel database. Delivery is at-least-once, so duplicates can occur.
CHANGE_LOG = Table(
    "change_log",
    (
        *_STATEMENT_FIELDS,
        Field("booking_id", "bigint"),
        Field("guest_id", "bigint"),
        Field("arrival", "timestamp_ntz"),
        Field("departure", "timestamp_ntz"),
        Field("country_id", "bigint"),
        Field("new_booking_id", "bigint"),
        Field("service_id", "bigint"),
        Field("staff_id", "bigint"),
        Field("login_name", "string"),
        Field("old_secret", "string", secret=True),
        Field("new_secret", "string", secret=True),
    ),
    key=("seq",),
)

# Front desk changes to guests and booking lines. `seq` values are comparable with the change log's.
DESK_LOG = Table(
    "desk_log",
    (
        *_STATEMENT_FIELDS,
        *dict.fromkeys(
            Field(f.name, f.type) for f in (*GUESTS.fields, *BOOKING_LINES.fields)
        ),
    ),
    key=("seq",),
)

# Account upserts and money transfers. Delivery is at-least-once, so duplicates can occur.
ACCOUNT_ENTRIES = Table(
    "account_entries",
    (
        Field("seq", "bigint", required=True),
        Field("logged_at", "timestamp_ntz", required=True),
        Field("op", "string", required=True),
        Field("outcome", "string"),
        Field("account_id", "bigint", required=True),
        Field("holder", "string"),
        Field("balance", "decimal(10,2)"),
        Field("payee_id", "bigint"),
        Field("amount", "decimal(10,2)"),
    ),
    key=("seq",),
)

# `last_seq` identifies the statement that last wrote the row, so stale updates can't overwrite it.
ACCOUNTS = Table(
    "accounts",
    (
        Field("account_id", "bigint", required=True),
        Field("holder", "string"),
        Field("balance", "decimal(10,2)"),
        Field("last_seq", "bigint", required=True),
    ),
    key=("account_id",),
)

# Grants, revokes and role changes, followed by user access requests.
ACCESS_LOG = Table(
    "access_log",
    (
        Field("seq", "bigint", required=True),
        Field("logged_at", "timestamp_ntz", required=True),
        Field("verb", "string", required=True),
        Field("principal", "string", required=True),
        Field("role_name", "string"),
        Field("privilege", "string"),
        Field("db_name", "string"),
        Field("object_name", "string"),
        Field("column_names", "array<string>"),
    ),
    key=("seq",),
)

# Events recorded after the access log. `seq` restarts, and objects include views and routines.
ACCESS_EVENTS = replace(ACCESS_LOG, name="access_events")
