"""Change log filters that work on both batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from tablewarden.schema.hostel import BOOKINGS
from tablewarden.schema.model import Table


def filter_committed(change_log: DataFrame) -> DataFrame:
    """Return the committed rows of the change log."""
    return change_log.where("outcome = 'commit'")


def get_committed_statements(change_log: DataFrame, table: Table, op: str) -> DataFrame:
    """Return the committed `op` statements for a table. Redelivered rows are not deduplicated."""
    return filter_committed(change_log).where(
        f"target_table = '{table.name}' AND op = '{op}'"
    )


def get_booking_changes(change_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return inserts, updates and deletes with a booking id, as full rows plus `seq`, `deleted`."""
    return change_log.where(
        f"target_table = '{BOOKINGS.name}' AND op IN ('insert', 'update', 'delete')"
        " AND booking_id IS NOT NULL"
    ).selectExpr(*BOOKINGS.columns, "seq", "op = 'delete' AS deleted", *extra_columns)
