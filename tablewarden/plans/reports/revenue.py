"""Revenue per booking, service, guest and month."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr

from tablewarden.frames import create_local_dataframe, union_all
from tablewarden.functions.collation import unicode_key
from tablewarden.functions.dates import get_month_bounds, nights
from tablewarden.functions.money import (
    money_or_zero,
    sum_net_amount,
    rounded_ratio,
    to_money,
)
from tablewarden.operators.joins import with_membership_flag, lookup_join
from tablewarden.operators.ordering import top
from tablewarden.plans.reports.amounts import (
    booking_amounts,
    get_booking_amounts,
    get_stay_amounts,
    guest_names,
    aggregate_monthly_amounts,
)
from tablewarden.schema.hostel import (
    BOOKING_LINES,
    BOOKINGS,
    COUNTRIES,
    GUESTS,
    SERVICES,
)
from tablewarden.sources.store import TableStore

# Reasons a line can be excluded from the revenue report. The first matching condition applies.
_COVERAGE_CONDITIONS = {
    "no_booking": "booking_id IS NULL",
    "unknown_booking": "has_booking IS NULL",
    "no_guest": "NOT has_guest",
    "no_country": "NOT has_country",
    "reported": "true",
}


def booking_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every booking with its guest, country, nights and line count, sorted by arrival."""
    db = TableStore(spark, data_dir)
    return (
        lookup_join(db.read(BOOKINGS), guest_names(db), "guest_id")
        .join(booking_amounts(db.read(BOOKING_LINES)), "booking_id", "left")
        .join(db.read(COUNTRIES), "country_id", "left")
        .select(*_stay_columns(), expr("coalesce(line_count, 0) AS line_count"))
        .orderBy("arrival", "booking_id")
    )


def booking_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue for each booking that has a guest, a country and lines, highest first."""
    db = TableStore(spark, data_dir)
    return _build_revenue_report(db, get_stay_amounts(db))


def month_detail(
    spark: SparkSession, data_dir: str, *, year: int = 2026, month: int = 6
) -> DataFrame:
    """Return the revenue report for bookings arriving in the given calendar month."""
    db = TableStore(spark, data_dir)
    return _build_revenue_report(
        db, get_stay_amounts(db, get_month_bounds(year, month))
    )


def period_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2026, 1, 1),
    end: datetime = datetime(2026, 12, 31),
) -> DataFrame:
    """Return net revenue per booking arriving from `start` to `end` inclusive, sorted by arrival."""
    db = TableStore(spark, data_dir)
    output_columns = [
        "booking_id",
        "first_name",
        "last_name",
        "country_name",
        "arrival",
        "departure",
    ]
    return (
        get_stay_amounts(db, (start, end))
        .join(db.read(COUNTRIES), "country_id")
        .select(*output_columns, to_money("amount").alias("net"))
        .orderBy("arrival", "booking_id")
    )


def booking_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount due for each booking that has a guest, or 0.00 if it has no charges."""
    db = TableStore(spark, data_dir)
    return (
        lookup_join(db.read(BOOKINGS), guest_names(db), "guest_id", "inner")
        .join(booking_amounts(db.read(BOOKING_LINES)), "booking_id", "left")
        .select("booking_id", "guest", money_or_zero("amount").alias("net"))
        .orderBy(desc("net"), "booking_id")
    )


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, units and net revenue per service, highest revenue first.

    Lines without a service name fall back to `service_text`. Lines are pre-aggregated by exact
    text, so the expensive collation-aware comparison only runs on distinct values.
    """
    db = TableStore(spark, data_dir)
    totals_by_text = (
        db.read(BOOKING_LINES)
        .groupBy("service_id", "service_text")
        .agg(
            expr("count(*) AS lines"),
            expr("sum(quantity) AS units"),
            sum_net_amount().alias("amount"),
        )
        .join(db.read(SERVICES), "service_id", "left")
        .withColumn("label", coalesce("service_name", "service_text"))
    )
    return (
        totals_by_text.groupBy("service_id", unicode_key("label").alias("label_key"))
        .agg(
            expr("min(label) AS service_label"),
            expr("sum(lines) AS line_count"),
            expr("sum(units) AS units"),
            to_money(F.sum("amount")).alias("net"),
        )
        .drop("label_key")
        .orderBy(desc("net"), "service_id", "service_label")
    )


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the booking count, distinct guests, net revenue and mean length of stay.

    Only bookings with lines are included, and the mean is weighted by each booking's line count.
    """
    stays = get_booking_amounts(TableStore(spark, data_dir)).withColumn(
        "nights", nights()
    )
    total_weight = expr("sum(if(nights IS NULL, 0, line_count))")
    mean_nights = rounded_ratio(
        expr("sum(nights * line_count)"), total_weight, places=1
    )
    return stays.agg(
        expr("count(*) AS booking_count"),
        expr("count(DISTINCT guest_id) AS guest_count"),
        to_money(F.sum("amount")).alias("net"),
        mean_nights.cast("decimal(12,1)").alias("mean_nights"),
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and net revenue of bookings with lines, per arrival month."""
    db = TableStore(spark, data_dir)
    return (
        aggregate_monthly_amounts(
            db.read(BOOKINGS), booking_amounts(db.read(BOOKING_LINES))
        )
        .select("arrival_month", "booking_count", to_money("amount").alias("net"))
        .orderBy("arrival_month")
    )


def top_guests(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top guests by spend with their stay counts, one row per guest and country."""
    db = TableStore(spark, data_dir)
    # A country may have several IDs. Map each name to a canonical ID to keep the grouping key numeric.
    country_name_window = Window.partitionBy(unicode_key("country_name"))
    countries = db.read(COUNTRIES).withColumn(
        "origin", F.min("country_id").over(country_name_window)
    )
    guest_totals = (
        get_booking_amounts(db)
        .join(countries, "country_id")
        .groupBy("guest_id", "origin")
        .agg(
            expr("min(country_name) AS country_name"),
            expr("count(*) AS stays"),
            to_money(F.sum("amount")).alias("net"),
        )
        .join(guest_names(db), "guest_id")
        .select("guest_id", "guest", "country_name", "stays", "net")
    )
    return top(guest_totals, [desc("net"), "guest_id", "country_name"], count)


def revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines, bookings and revenue reported or excluded, by type of broken reference."""
    db = TableStore(spark, data_dir)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _COVERAGE_CONDITIONS.items()
    )
    flagged_df = bookings = db.read(BOOKINGS).selectExpr("*", "true AS has_booking")
    for parent, flag_column in ((GUESTS, "has_guest"), (COUNTRIES, "has_country")):
        flagged_df = with_membership_flag(
            flagged_df,
            parent.id,
            db.read(parent).select(parent.id),
            flag_column,
            bookings,
        )
    totals = (
        booking_amounts(db.read(BOOKING_LINES))
        .join(flagged_df, "booking_id", "left")
        .selectExpr(
            f"CASE {when_clauses} END AS category", "booking_id", "line_count", "amount"
        )
    )
    categories = create_local_dataframe(
        spark, [(name,) for name in _COVERAGE_CONDITIONS], "category string"
    )
    return (
        union_all([totals, categories])
        .groupBy("category")
        .agg(
            expr("coalesce(sum(line_count), 0) AS line_count"),
            expr("count(booking_id) AS booking_count"),
            money_or_zero(F.sum("amount")).alias("net"),
        )
    )


def _build_revenue_report(db: TableStore, stays: DataFrame) -> DataFrame:
    return (
        stays.join(db.read(COUNTRIES), "country_id")
        .select(*_stay_columns(), to_money("amount").alias("net"))
        .orderBy(desc("net"), "booking_id")
    )


def _stay_columns() -> list[Column | str]:
    return [
        "booking_id",
        "guest",
        "country_name",
        "arrival",
        "departure",
        nights().alias("nights"),
    ]
