"""Populate the company database, enforcing single-column, composite and foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tablewarden.frames import Tables, row_counts, union_all
from tablewarden.operators.changes import with_defaults
from tablewarden.operators.constraints import flag_orphans
from tablewarden.schema.company import COMPANY
from tablewarden.schema.model import Table, not_null, topological_sort
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore


def set_up_company(candidates: Tables, out: TableStore) -> DataFrame:
    """Create each missing table from its candidate rows, parent tables first.

    Returns per-table counts of input rows (`offered`), rejected rows (`null_key`,
    `unknown_parent`, `repeated`) and `stored_rows`. Omitted columns take their default, and
    foreign keys to tables not in `candidates` are not checked.
    """
    stored, counts = {}, []
    for table in topological_sort(
        table for table in COMPANY if table.name in candidates
    ):
        validated = _validate_candidates(
            with_defaults(candidates[table.name], table), table, stored
        )
        if not out.find(table.name):
            out.write(table.name, validated.where("fault IS NULL").select("row.*"))
        stored[table.name] = out.read(table)
        counts.append(
            validated.selectExpr(
                f"'{table.name}' AS table_name",
                "sum(offers) AS offered",
                "sum(offers) FILTER (WHERE fault = 'null_key') AS null_key",
                "sum(offers) FILTER (WHERE fault = 'unknown_parent') AS unknown_parent",
                "sum(offers - 1) FILTER (WHERE fault IS NULL) AS repeated",
            )
        )
    stored_counts = row_counts(stored).toDF("table_name", "stored_rows")
    return union_all(counts).fillna(0).join(stored_counts, "table_name")


def _validate_candidates(df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Return the row count (`offers`) and minimum `row` per key and first violation (`fault`)."""
    foreign_keys = table.links_into(parents)
    non_key_fk_columns = [
        fk.column for fk in foreign_keys if fk.column not in table.key
    ]
    deduplicated = materialize(
        df.groupBy(*table.key, *non_key_fk_columns).agg(
            count("*").alias("offers"), F.min(struct(*table.columns)).alias("row")
        )
    )
    is_orphan = " OR ".join(fk.name for fk in foreign_keys) or "false"
    violation_sql = f"""CASE
        WHEN {not_null("null_key", *table.key).broken_when} THEN 'null_key'
        WHEN {is_orphan} THEN 'unknown_parent' END"""
    validated = flag_orphans(deduplicated, foreign_keys, parents).withColumn(
        "fault", expr(violation_sql)
    )
    if not non_key_fk_columns:
        return validated
    # Aggregate again, since one primary key may appear with different foreign key values.
    return validated.groupBy("fault", *table.key).agg(
        F.sum("offers").alias("offers"), F.min("row").alias("row")
    )
