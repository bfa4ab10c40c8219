"""Reports based on global ranks, tiers, running totals and comparisons with the mean."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, percentile_approx

from tablewarden.frames import union_all
from tablewarden.functions.money import rounded_ratio, to_money
from tablewarden.operators.ordering import (
    tile,
    with_row_number,
    with_rank,
    with_running_total,
)
from tablewarden.plans.reports.amounts import get_stay_amounts
from tablewarden.schema.hostel import BOOKING_LINES, COUNTRIES
from tablewarden.sources.store import TableStore


def revenue_tiers(spark: SparkSession, data_dir: str, *, tiers: int = 3) -> DataFrame:
    """Rank bookings by unrounded revenue and split them into equal-sized tiers."""
    stays = get_stay_amounts(TableStore(spark, data_dir)).select(
        "booking_id", "guest", "amount"
    )
    tier = tile("pos", col("last_pos"), tiers)
    return _rank_stays(stays).select(
        "booking_id", "guest", "net", "revenue_rank", tier.alias("tier")
    )


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's revenue rank and the running revenue total by arrival.

    Bookings with the same arrival share a running total. Each arrival's subtotal is added as a
    separate row that sorts just before its bookings. The booking rows contribute nothing to the
    running sum, so they all get the same value without a join, regardless of the number of ties.
    """
    stays = get_stay_amounts(TableStore(spark, data_dir))
    stays = stays.select("booking_id", "guest", "arrival", "amount")
    stays_with_subtotals = union_all(
        [stays, stays.groupBy("arrival").agg(F.sum("amount").alias("total"))]
    )
    running_totals = with_running_total(
        stays_with_subtotals, ["arrival", "booking_id"], "total", "running"
    )
    return (
        _rank_stays(running_totals.where("booking_id IS NOT NULL").drop("total"))
        .withColumn("running_net", to_money("running"))
        .select("booking_id", "guest", "arrival", "net", "revenue_rank", "running_net")
    )


def above_average_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings whose net revenue exceeds the mean, with the difference in `gap`."""
    return _filter_above_mean(
        get_stay_amounts(TableStore(spark, data_dir)), "booking_id", "guest"
    )


def above_average_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return above-average bookings, excluding unknown countries from both the mean and result."""
    db = TableStore(spark, data_dir)
    stays_with_country = get_stay_amounts(db).join(db.read(COUNTRIES), "country_id")
    return _filter_above_mean(stays_with_country, "booking_id", "guest", "country_name")


def revenue_tier_bounds_estimate(
    spark: SparkSession, data_dir: str, *, tiers: int = 3
) -> DataFrame:
    """Estimate the lower bound on net revenue for every tier except the last.

    Uses a quantile sketch to avoid a sort. The rank error is at most 1/10,000 of the booking count.
    """
    quantiles = [1 - tier / tiers for tier in range(1, tiers)]
    bounds_df = get_stay_amounts(TableStore(spark, data_dir)).agg(
        expr("count(*) AS booking_count"),
        percentile_approx(to_money("amount"), quantiles, 10_000).alias("bounds"),
    )
    return bounds_df.selectExpr(
        "*", f"explode(sequence(1, {tiers - 1})) AS tier"
    ).selectExpr("tier", "booking_count", "bounds[tier - 1] AS lower_bound")


def costly_lines_sorted(
    spark: SparkSession, data_dir: str, *, above: Decimal = Decimal(100)
) -> DataFrame:
    """Return all lines priced above a threshold, numbered by descending price."""
    expensive_lines = (
        TableStore(spark, data_dir).read(BOOKING_LINES).where(col("price") > above)
    )
    return with_row_number(expensive_lines, [desc("price"), "line_id"]).select(
        "pos", *expensive_lines.columns
    )


def _rank_stays(stays: DataFrame) -> DataFrame:
    ranked_df = with_rank(stays, [-col("amount")], ["booking_id"], "revenue_rank")
    return ranked_df.withColumn("net", to_money("amount"))


def _filter_above_mean(bookings: DataFrame, *output_columns: str) -> DataFrame:
    """Keep the bookings whose rounded net amount exceeds the mean of those amounts.

    Compares net * n with the total over all n bookings to avoid rounding the mean.
    """
    net_amounts = bookings.select(*output_columns, to_money("amount").alias("net"))
    overall_stats = net_amounts.selectExpr(
        "struct(sum(net) AS total, count(*) AS n)"
    ).scalar()
    scaled_excess = expr("net * overall.n - overall.total")
    return (
        net_amounts.withColumn("overall", overall_stats)
        .where(scaled_excess > 0)
        .select(
            *output_columns,
            "net",
            rounded_ratio(scaled_excess, col("overall.n"), places=2).alias("gap"),
        )
        .orderBy(desc("net"), "booking_id")
    )
