"""Column profiling for evaluating candidate keys and file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from tablewarden.frames import union_all
from tablewarden.operators.constraints import find_key_conflicts
from tablewarden.operators.profile import estimated_profile, exact_profile
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS
from tablewarden.schema.registry import ADDRESSES, PERSONS
from tablewarden.sources.store import TableStore

# Filter columns and join keys, excluding enforced primary keys.
LOOKUP_COLUMNS = {
    BOOKINGS: ("guest_id", "country_id", "arrival"),
    BOOKING_LINES: ("booking_id", "service_id", "staff_id"),
    PERSONS: ("email", "address_id"),
    ADDRESSES: ("address_id", "postcode"),
}


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, cardinality, skew and selectivity for booking and line keys."""
    store = TableStore(spark, data_dir)
    profiles = []
    for table in (BOOKINGS, BOOKING_LINES):
        profile = exact_profile(store.read(table), [table.id, *LOOKUP_COLUMNS[table]])
        profiles.append(profile.selectExpr(f"'{table.name}' AS table_name", "*"))
    selectivity = try_divide("distinct_count", "row_count")
    return union_all(profiles).withColumn("selectivity", selectivity)


def key_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every lookup column, using one scan per table."""
    store = TableStore(spark, data_dir)
    return union_all(
        estimated_profile(store.read(table), columns).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, columns in LOOKUP_COLUMNS.items()
    )


def composite_key_check(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "lineitem",
    key: Sequence[str] = ("l_orderkey", "l_linenumber"),
) -> DataFrame:
    """Return the values that violate a candidate key. An empty result means the key is valid."""
    return find_key_conflicts(TableStore(spark, data_dir).read(table), key)
