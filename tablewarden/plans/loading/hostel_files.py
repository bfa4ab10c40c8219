"""Load the hostel source files, enforcing primary keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablewarden.frames import Tables, row_counts, union_all
from tablewarden.operators.constraints import count_rule_violations
from tablewarden.plans.loading.batch import (
    REJECT_COLUMNS,
    ParsedBatch,
    parse_batches,
    rejected_lines,
)
from tablewarden.plans.quality.findings import dangling_lines, find_duplicate_logins
from tablewarden.plans.quality.repair import repair_tables
from tablewarden.schema.hostel import BOOKING_LINES, HOSTEL_TABLES, STAFF
from tablewarden.sources.scratch import materialize_all
from tablewarden.sources.store import TableStore, get_output_store


def booking_files_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load, repair and write the six hostel tables, and return control counts for each.

    Foreign keys are checked only after all tables are loaded. Also writes `rejected_lines`,
    `dangling_lines`, `repeated_logins` and `range_findings`.
    """
    batches = parse_batches(TableStore(spark, data_dir), HOSTEL_TABLES)
    loaded = materialize_all(
        {batch.table.name: batch.first_rows() for batch in batches}
    )
    repaired = repair_tables(loaded)
    written = get_output_store(spark, out_dir).write_all(
        {
            **{
                table.name: repaired[table.name].select(*table.columns)
                for table in HOSTEL_TABLES
            },
            "rejected_lines": rejected_lines(batches),
            "dangling_lines": dangling_lines(loaded),
            "repeated_logins": find_duplicate_logins(loaded[STAFF.name]),
            "range_findings": count_rule_violations(
                loaded[BOOKING_LINES.name], BOOKING_LINES.rules
            ),
        }
    )
    return _compute_control_counts(batches, repaired, written)


def import_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write unloadable hostel lines to `rejected_lines`, with their source location and reason."""
    rejects = rejected_lines(parse_batches(TableStore(spark, data_dir), HOSTEL_TABLES))
    return (
        get_output_store(spark, out_dir)
        .write("rejected_lines", rejects)
        .select(*REJECT_COLUMNS)
    )


def _compute_control_counts(
    batches: Sequence[ParsedBatch], repaired: Tables, written: Tables
) -> DataFrame:
    """Compute each count from its own source, so the totals reconcile only if no line was lost."""
    read_counts = [
        batch.parsed.selectExpr("target_table", "1 AS lines_read") for batch in batches
    ]
    rejected_counts = written["rejected_lines"].selectExpr(
        "target_table",
        "int(reason != 'repeated_key') AS malformed",
        "int(reason = 'repeated_key') AS repeated",
    )
    loaded_counts = row_counts({name: written[name] for name in repaired}).toDF(
        "target_table", "loaded"
    )
    repaired_counts = row_counts(
        {name: df.where("repaired") for name, df in repaired.items()}
    )
    orphan_counts = row_counts({BOOKING_LINES.name: written["dangling_lines"]})
    counts = union_all(
        [
            *read_counts,
            rejected_counts,
            loaded_counts,
            repaired_counts.toDF("target_table", "repaired"),
            orphan_counts.toDF("target_table", "dangling"),
        ]
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts.columns[1:]
    ]
    return counts.groupBy(col("target_table").alias("table_name")).agg(*totals)
