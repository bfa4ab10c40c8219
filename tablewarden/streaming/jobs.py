"""The streaming jobs. Each returns its stored result once it has caught up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablewarden.frames import run_concurrently, union_all
from tablewarden.functions.money import to_money
from tablewarden.operators.constraints import first_error_code_sql
from tablewarden.plans.changes.audit import build_audit_entries
from tablewarden.plans.changes.log import (
    get_booking_changes,
    filter_committed,
    get_committed_statements,
)
from tablewarden.plans.loading.batch import ParsedBatch, get_table_lines
from tablewarden.plans.quality.repair import repair_table
from tablewarden.plans.reports.amounts import booking_amounts, aggregate_monthly_amounts
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, COUNTRIES, GUESTS, STAFF
from tablewarden.schema.logs import CHANGE_LOG, IMPORT_LINES
from tablewarden.schema.model import Field, Table
from tablewarden.sources.layout import filter_by_key_range
from tablewarden.sources.scratch import scratch_scope
from tablewarden.sources.store import TableStore, get_output_store
from tablewarden.streaming.feed import CATCH_UP, BatchId, Feed, Pace, consume
from tablewarden.streaming.sinks import MergedTable, append_new_records, read_appended

# `amount` is never rounded. Totals cover one `source` version of the lines, up to `batch_id`.
MONTHLY_TOTALS = Table(
    "monthly_totals",
    (
        Field("arrival_month", "string"),
        Field("line_count", "bigint", required=True),
        Field("amount", "decimal(38,6)", required=True),
        Field("source", "string", required=True),
        Field("batch_id", "bigint", required=True),
    ),
    key=("arrival_month",),
)


def stream_booking_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Validate the stay dates of booking writes and route to `<accepted|rejected>_bookings`."""
    out = get_output_store(spark, out_dir)
    error_code = first_error_code_sql(BOOKINGS.rules)

    def validate_writes(log_df: DataFrame) -> DataFrame:
        writes_df = log_df.where(
            f"target_table = '{BOOKINGS.name}' AND op IN ('insert', 'update')"
        )
        return writes_df.selectExpr(
            "seq",
            "logged_at",
            "booking_id",
            "arrival",
            "departure",
            f"if({error_code} IS NULL, 'accepted', 'rejected') AS verdict",
            f"{error_code} AS error_code",
        )

    source = Feed(TableStore(spark, data_dir), CHANGE_LOG, validate_writes)
    outputs = {"accepted": "accepted_bookings", "rejected": "rejected_bookings"}

    def route_batch(batch_df: DataFrame, _: BatchId) -> None:
        def write_output(verdict: str) -> None:
            append_new_records(
                out,
                outputs[verdict],
                batch_df.where(f"verdict = '{verdict}'"),
                "logged_at",
            )

        run_concurrently(spark, write_output, outputs)

    consume(source, route_batch, out, "booking_validation", pace)
    routed_df = union_all(
        read_appended(out, name, source.stored()) for name in outputs.values()
    )
    return routed_df.drop("logged_at")


def stream_secret_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append an entry to `secret_audit` for each password change, omitting the secret values."""
    db = TableStore(spark, data_dir)
    out = get_output_store(spark, out_dir)
    source = Feed(
        db,
        CHANGE_LOG,
        lambda df: build_audit_entries(get_committed_statements(df, STAFF, "update")),
    )

    def append_entries(batch_df: DataFrame, _: BatchId) -> None:
        append_new_records(out, "secret_audit", batch_df, "changed_at")

    consume(source, append_entries, out, "secret_audit", pace)
    return read_appended(out, "secret_audit", source.stored())


def stream_booking_replica(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain a replica of bookings from the change log, handling late and duplicate rows."""
    db = TableStore(spark, data_dir)
    out = get_output_store(spark, out_dir)
    replica = MergedTable(out, BOOKINGS, "booking_replica")
    replica.create(db.read(BOOKINGS))

    def get_versioned_changes(log_df: DataFrame) -> DataFrame:
        return get_booking_changes(filter_committed(log_df)).withColumnRenamed(
            "seq", "version"
        )

    source = Feed(db, CHANGE_LOG, get_versioned_changes)
    consume(
        source,
        lambda batch_df, _: replica.merge(batch_df),
        out,
        "booking_replica",
        pace,
    )
    return replica.read().withColumnRenamed("version", "last_seq")


def stream_booking_files_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Load booking files as they arrive, setting unknown guest and country references to null.

    Deduplicate by booking id, keeping the line with the lowest `raw_id` even if it arrives last.
    Malformed lines go to `rejected_booking_lines`.
    """
    db = TableStore(spark, data_dir)
    out = get_output_store(spark, out_dir)
    target = MergedTable(out, BOOKINGS, "loaded_bookings")

    def load_batch(lines_df: DataFrame, _: BatchId) -> None:
        with scratch_scope():
            parsed = ParsedBatch.from_lines(lines_df, BOOKINGS)
            out.append_new_keys("rejected_booking_lines", parsed.malformed, "raw_id")
            tables = {**db.read_all([GUESTS, COUNTRIES]), BOOKINGS.name: parsed.rows}
            # Bitwise NOT reverses the order, so the earliest line gets the highest version.
            select_exprs = [*BOOKINGS.columns, "~raw_id AS version", "false AS deleted"]
            target.merge(repair_table(BOOKINGS, tables).selectExpr(*select_exprs))

    source = Feed(db, IMPORT_LINES, lambda df: get_table_lines(df, BOOKINGS.name))
    consume(source, load_batch, out, "booking_files_load", pace)
    return target.read().selectExpr(*BOOKINGS.columns, "~version AS raw_id")


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain line counts and net revenue per arrival month in `monthly_totals` as lines arrive.

    Each batch is pre-aggregated by booking before the join to bookings, which a streaming join
    can't do. When a new version of the lines table is published, the totals are rebuilt from it.
    """
    db = TableStore(spark, data_dir)
    out = get_output_store(spark, out_dir)

    def read_totals(version: str) -> DataFrame:
        return out.read_or_empty(MONTHLY_TOTALS).where(col("source") == version)

    def update_totals(lines_df: DataFrame, batch_id: BatchId) -> None:
        totals_df = read_totals(batch_id.version)
        if not totals_df.where(f"batch_id >= {batch_id.number}").isEmpty():
            return
        bookings_df = filter_by_key_range(db.read(BOOKINGS), lines_df, "booking_id")
        updated_df = (
            union_all(
                [
                    totals_df,
                    aggregate_monthly_amounts(bookings_df, booking_amounts(lines_df)),
                ]
            )
            .groupBy("arrival_month")
            .agg(expr("sum(line_count) AS line_count"), expr("sum(amount) AS amount"))
            .withColumn("source", lit(batch_id.version))
            .withColumn("batch_id", lit(batch_id.number).cast("long"))
        )
        out.write(MONTHLY_TOTALS.name, updated_df)
        out.retire_own_versions(MONTHLY_TOTALS.name)

    required_columns = ["booking_id", "quantity", "price", "discount_pct"]
    source = Feed(db, BOOKING_LINES, lambda df: df.select(*required_columns))
    consume(source, update_totals, out, "monthly_revenue", pace)
    totals_df = read_totals(source.version().name)
    return totals_df.select(
        "arrival_month", "line_count", to_money("amount").alias("net")
    )
