"""Low-cost estimates and a revenue forecast, intended for planning rather than accounting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, month, zeroifnull

from tablewarden.frames import create_local_dataframe
from tablewarden.functions.dates import month_start, is_within_months
from tablewarden.functions.money import money_or_zero
from tablewarden.operators.profile import distinct_sketch
from tablewarden.plans.reports.amounts import get_booking_amounts
from tablewarden.schema.hostel import BOOKINGS, COUNTRIES
from tablewarden.sources.store import TableStore

# Forecasts with an absolute value below this threshold are reported as zero.
_NEGLIGIBLE_THRESHOLD = 0.001


def monthly_guests_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and approximate distinct guests per arrival month, per year and overall.

    One HyperLogLog sketch is built per month, then merged for the yearly and overall rollups.
    """
    periods_expr = (
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    monthly_sketches = (
        TableStore(spark, data_dir)
        .read(BOOKINGS)
        .where("arrival IS NOT NULL")
        .groupBy(month_start("arrival").alias("month"))
        .agg(expr("count(*) AS bookings"), distinct_sketch("guest_id").alias("guests"))
        .selectExpr(f"explode({periods_expr}) AS period_name", "bookings", "guests")
    )
    default_total_df = create_local_dataframe(
        spark, [("all", 0)], "period_name string, bookings bigint"
    )
    return (
        monthly_sketches.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("period_name")
        .agg(
            expr("sum(bookings) AS booking_count"),
            expr("hll_sketch_estimate(hll_union_agg(guests, true)) AS guest_estimate"),
        )
    )


def monthly_revenue_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2026, training_years: int = 3
) -> DataFrame:
    """Forecast each country's monthly revenue for `year` from prior years, alongside actuals.

    The model is a level per calendar month plus a shared linear trend, fitted by least squares.
    Months without revenue count as zero, so every month has the same number of observations and
    the fit has a closed form: the trend is cov(year, revenue) / var(year), and a month's level is
    its mean. Both are computed from sums and stay exact until the final division.
    """
    if training_years < 2:
        raise ValueError("A trend needs at least two training years")
    db = TableStore(spark, data_dir)
    first_year = year - training_years
    mean_year = (first_year + year - 1) / 2
    sum_of_squares = 12 * sum(
        (training_year - mean_year) ** 2 for training_year in range(first_year, year)
    )

    training_filter = f"FILTER (WHERE year(arrival) < {year})"
    monthly_stats = (
        get_booking_amounts(db)
        .where(
            is_within_months("arrival", first_year, 1, months=12 * (training_years + 1))
        )
        .groupBy("country_id", month("arrival").alias("month"))
        .agg(
            expr(f"sum(amount) {training_filter} AS total"),
            expr(
                f"sum(amount * (year(arrival) - {mean_year})) {training_filter} AS moment"
            ),
            expr(f"sum(amount) FILTER (WHERE year(arrival) = {year}) AS actual"),
        )
    )
    country_months = db.read(COUNTRIES).selectExpr(
        "country_id", "explode(sequence(1, 12)) AS month"
    )
    yearly_trend = (
        F.sum("moment").over(Window.partitionBy("country_id")).cast("double")
        / sum_of_squares
    )
    level = col("total").cast("double") / training_years
    forecast = zeroifnull(level) + zeroifnull(yearly_trend) * (year - mean_year)
    return (
        country_months.join(monthly_stats, ["country_id", "month"], "left")
        .withColumn("forecast", forecast)
        .select(
            "country_id",
            format_string(f"{year:04d}-%02d", "month").alias("arrival_month"),
            expr(
                f"if(abs(forecast) < {_NEGLIGIBLE_THRESHOLD}, 0, forecast) AS forecast"
            ),
            money_or_zero("actual").alias("actual_net"),
        )
    )
