"""Regular expression search on text columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate

from tablewarden.frames import union_all
from tablewarden.schema.registry import ADDRESSES, PERSONS
from tablewarden.sources.store import TableStore

# Postcodes with a leading zero, a set of street names, and one provider's numbered email addresses.
REGISTRY_SEARCHES = (
    (ADDRESSES, "postcode", "^0"),
    (ADDRESSES, "street", "^(öl|br|schn).*(weg|straße)"),
    (PERSONS, "email", r"[0-9]{2}@post\."),
)


def search_column(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ADDRESSES.name,
    column: str = "postcode",
    pattern: str = "^0",
) -> DataFrame:
    """Return the rows of `table` where `column` contains a case-insensitive regex match.

    Uses simple case folding, so Ö matches ö but ß doesn't match ss. Matching is accent-sensitive.
    `^` anchors to the start of the value, `.` matches any character but LF, and null never matches.
    """
    # Java doesn't case-fold the capital sharp s, and treats the Turkish İ and ı as variants of i.
    # Map those two to Unicode noncharacters, which are reserved for internal use.
    special_chars = "ẞİı"
    replacements = "ß\ufdd0\ufdd1"
    regex = "(?iud)" + pattern.translate(str.maketrans(special_chars, replacements))
    is_match = translate(column, special_chars, replacements).rlike(regex)
    return TableStore(spark, data_dir).read(table).where(is_match)


def column_regexp_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predefined registry searches and label each match with its column name."""
    return union_all(
        search_column(
            spark, data_dir, table=table.name, column=column, pattern=pattern
        ).selectExpr(
            f"'{column}' AS search_name",
            f"{table.id} AS record_id",
            f"{column} AS found_value",
        )
        for table, column, pattern in REGISTRY_SEARCHES
    )
