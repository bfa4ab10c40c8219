"""Date arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    datediff,
    lit,
    make_dt_interval,
    trunc,
)


def wall_clock(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which allows Parquet predicate pushdown on NTZ columns."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def nights(arrival: str = "arrival", departure: str = "departure") -> Column:
    """Return the number of calendar days between two timestamps, ignoring the time of day."""
    return datediff(departure, arrival)


def add_days(moment: str, days: int) -> Column:
    """Add days to a timestamp, preserving the time of day."""
    return col(moment) + make_dt_interval(lit(days))


def month_start(moment: str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the formatted label."""
    return trunc(col(moment).cast("date"), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def get_month_bounds(
    year: int, month: int, months: int = 1
) -> tuple[datetime, datetime]:
    """Return the first and last microsecond of a range of calendar months."""
    year_offset, end_month = divmod(month - 1 + months, 12)
    end = datetime(year + year_offset, end_month + 1, 1)
    return datetime(year, month, 1), end - datetime.resolution


def is_within_months(moment: str, year: int, month: int, months: int = 1) -> Column:
    """Check whether a timestamp is in the given months, using a range filter for data skipping."""
    return col(moment).between(*map(wall_clock, get_month_bounds(year, month, months)))
