"""Per-booking and per-month aggregates shared by the revenue reports.

Lines are always aggregated by booking before any join. This reduces the largest table first and
mitigates skew: partial aggregation shuffles one row per task, even for a booking that has a third
of all lines.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablewarden.functions.dates import month_label, month_start, wall_clock
from tablewarden.functions.money import sum_net_amount
from tablewarden.functions.text import full_name
from tablewarden.operators.joins import lookup_join
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, GUESTS
from tablewarden.sources.layout import filter_by_key_range
from tablewarden.sources.store import TableStore


def booking_amounts(lines: DataFrame) -> DataFrame:
    """Aggregate lines by `booking_id` into an unrounded `amount` and a `line_count`."""
    return lines.groupBy("booking_id").agg(
        sum_net_amount().alias("amount"), expr("count(*) AS line_count")
    )


def get_booking_amounts(db: TableStore) -> DataFrame:
    """Return the bookings that have lines, with their `amount` and `line_count`."""
    return db.read(BOOKINGS).join(booking_amounts(db.read(BOOKING_LINES)), "booking_id")


def guest_names(db: TableStore) -> DataFrame:
    """Return each `guest_id` with its display name in `guest`."""
    return db.read(GUESTS).select("guest_id", full_name().alias("guest"))


def bookings_by_month(db: TableStore) -> DataFrame:
    """Return bookings with an `arrival_month` column.

    If the table is partitioned by that column, filters on it enable partition pruning.
    """
    bookings = db.read_partitioned(BOOKINGS)
    if "arrival_month" in bookings.columns:
        return bookings.withColumn("arrival_month", col("arrival_month").cast("string"))
    return bookings.withColumn("arrival_month", month_label(month_start("arrival")))


def get_stay_amounts(
    db: TableStore, arrival_range: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Return the bookings that have lines and a matching guest, with `amount` and guest names.

    `arrival_range` optionally filters arrivals to an inclusive (start, end) range.
    """
    lines = db.read(BOOKING_LINES)
    if arrival_range:
        arrival_filter = col("arrival").between(*map(wall_clock, arrival_range))
        partition_filter = col("arrival_month").between(
            *(bound.isoformat()[:7] for bound in arrival_range)
        )
        bookings = (
            bookings_by_month(db)
            .where(arrival_filter & partition_filter)
            .select(*BOOKINGS.columns)
        )
        lines = filter_by_key_range(lines, bookings, "booking_id")
    else:
        bookings = db.read(BOOKINGS)
    bookings_with_amounts = bookings.join(booking_amounts(lines), "booking_id")
    guests = db.read(GUESTS).select("guest_id", "first_name", "last_name")
    stays = lookup_join(
        bookings_with_amounts, guests, "guest_id", "inner", keys_from=bookings
    )
    return stays.withColumn("guest", full_name())


def aggregate_monthly_amounts(bookings: DataFrame, amounts: DataFrame) -> DataFrame:
    """Aggregate `booking_count`, `line_count` and the unrounded `amount` by `arrival_month`."""
    return (
        bookings.join(amounts, "booking_id")
        .groupBy(month_start("arrival").alias("arrival_month"))
        .agg(
            expr("count(*) AS booking_count"),
            expr("sum(line_count) AS line_count"),
            expr("sum(amount) AS amount"),
        )
        .withColumn("arrival_month", month_label("arrival_month"))
    )
