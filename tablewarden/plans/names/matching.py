"""Collation-based name matching and guest search by name pattern."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, rtrim

from tablewarden.functions.collation import (
    case_sensitive_key,
    general_key,
    phonebook_key,
    unicode_key,
)
from tablewarden.functions.text import fold, fold_text
from tablewarden.schema.hostel import GUESTS
from tablewarden.sources.store import TableStore

_COLLATIONS = {
    "case_sensitive_matches": case_sensitive_key,
    "unicode_matches": unicode_key,
    "general_matches": general_key,
    "phonebook_matches": phonebook_key,
}


def surname_collation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the guests that match each surname spelling under each collation."""
    match_counts = {
        name: F.sum("guests").over(Window.partitionBy(collation_key("last_name")))
        for name, collation_key in _COLLATIONS.items()
    }
    spellings = _count_surname_spellings(TableStore(spark, data_dir))
    return spellings.withColumns(match_counts).selectExpr(
        "last_name", "guests AS binary_matches", *match_counts
    )


def collation_change_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surnames that become equal when switching from general to phone-book collation."""
    return (
        _count_surname_spellings(TableStore(spark, data_dir))
        .groupBy(phonebook_key("last_name").alias("new_name"))
        .agg(
            expr("min(first_guest_id) AS first_guest_id"),
            expr("min(last_name) AS last_name"),
            count_distinct(general_key("last_name")).alias("old_names"),
            expr("sum(guests) AS guest_count"),
        )
        .where("old_names > 1")
        .drop("new_name")
    )


def guest_name_search(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "%öl_%",
    languages: Sequence[str] = ("de", "fr"),
) -> DataFrame:
    """Filter guests by language and a last-name LIKE pattern, ignoring case and accents."""
    return (
        TableStore(spark, data_dir)
        .read(GUESTS)
        .where(
            rtrim(fold("lang")).isin([fold_text(language) for language in languages])
        )
        .where(fold("last_name").like(fold_text(pattern)))
        .select("guest_id", "first_name", "last_name", "city", "lang")
    )


def _count_surname_spellings(store: TableStore) -> DataFrame:
    """Count guests per exact surname, so common names don't skew the collation steps."""
    return (
        store.read(GUESTS)
        .where("last_name IS NOT NULL")
        .groupBy("last_name")
        .agg(expr("count(*) AS guests"), expr("min(guest_id) AS first_guest_id"))
    )
