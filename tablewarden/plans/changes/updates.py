"""Update jobs: conditional updates, change log replay and column type changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewarden.functions.dates import add_days, wall_clock
from tablewarden.operators.changes import alter_column, update, apply_ordered_updates
from tablewarden.plans.changes.log import get_committed_statements
from tablewarden.schema.hostel import (
    BOOKING_LINES,
    BOOKINGS,
    DISCOUNT_RANGE,
    SENTINEL_DATE,
    STAFF,
    STAY_ORDER,
)
from tablewarden.schema.logs import CHANGE_LOG
from tablewarden.schema.model import Field
from tablewarden.sources.store import TableStore, get_output_store


def departure_bulk_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, days: int = 3
) -> DataFrame:
    """Set the departure to arrival plus `days` where it is null or not after the arrival.

    Also writes `update_report` with the matched and changed row counts.
    """
    updated = update(
        TableStore(spark, data_dir).read(BOOKINGS),
        expr(f"departure IS NULL OR {STAY_ORDER.broken_when}"),
        {"departure": add_days("arrival", days)},
    )
    report = updated.selectExpr(
        "count_if(was_matched) AS rows_matched", "count_if(was_changed) AS rows_changed"
    )
    get_output_store(spark, out_dir).write_all(
        {BOOKINGS.name: updated.select(*BOOKINGS.columns), "update_report": report}
    )
    return updated.select(
        "booking_id", "arrival", "departure", "was_matched", "was_changed"
    )


def stamp_inactive_staff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Set `deactivated_on` to the current date for inactive staff with no deactivation date.

    The current time is evaluated once up front, so the written table and the result always match.
    """
    run_timestamp = wall_clock(now or spark.sql("SELECT localtimestamp()").first()[0])
    updated = update(
        TableStore(spark, data_dir).read(STAFF),
        expr(
            f"is_active = 0 AND coalesce(deactivated_on, {SENTINEL_DATE}) = {SENTINEL_DATE}"
        ),
        {"deactivated_on": run_timestamp},
        touch={"updated_at": run_timestamp},
    )
    get_output_store(spark, out_dir).write(STAFF.name, updated.select(*STAFF.columns))
    return updated.selectExpr(
        "staff_id", "deactivated_on", "updated_at", "was_changed AS stamped"
    )


def staff_deactivation_stamp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `stamp_inactive_staff` as of the day after the change log ends, for reproducibility."""
    return stamp_inactive_staff(spark, data_dir, out_dir, now=datetime(2026, 6, 15, 12))


def staff_update_touch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply logged staff updates in order, setting `updated_at` only when a value changes."""
    db = TableStore(spark, data_dir)
    columns = ["staff_id", "login_name", "secret_value", "updated_at"]
    updates = (
        get_committed_statements(db.read(CHANGE_LOG), STAFF, "update")
        .dropna(subset=["staff_id", "login_name"])
        .withColumnsRenamed({"new_secret": "secret_value", "logged_at": "updated_at"})
        .select("seq", *columns)
        .distinct()
    )
    updated = apply_ordered_updates(
        db.read(STAFF), updates, STAFF, "seq", touch="updated_at"
    )
    get_output_store(spark, out_dir).write(STAFF.name, updated.select(*STAFF.columns))
    return updated.select(*columns, "matched_count", "changed_count")


def discount_column_narrowing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    new_type: str = "decimal(4,2)",
) -> DataFrame:
    """Rewrite booking lines with a narrower discount type, without clamping or rounding values.

    Rows that don't fit the type or violate the discount rule are written to `discount_quarantine`.
    """
    lines = TableStore(spark, data_dir).read(BOOKING_LINES)
    altered = alter_column(lines, Field("discount_pct", new_type), [DISCOUNT_RANGE])
    get_output_store(spark, out_dir).write_all(
        {
            BOOKING_LINES.name: altered.where("verdict = 'ok'").select(
                *BOOKING_LINES.columns
            ),
            "discount_quarantine": altered.where("verdict != 'ok'"),
        }
    )
    return altered.select("line_id", "discount_pct", "verdict")
