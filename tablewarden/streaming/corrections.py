"""Maintain each booking's amount due as its lines are updated, reassigned or deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablewarden.functions.money import to_money
from tablewarden.operators.constraints import first_error_code_sql
from tablewarden.operators.joins import lookup_join
from tablewarden.plans.changes.log import filter_committed
from tablewarden.plans.reports.amounts import booking_amounts
from tablewarden.schema.hostel import BOOKING_LINES
from tablewarden.schema.logs import DESK_LOG
from tablewarden.schema.model import Field, Table, not_null
from tablewarden.sources.scratch import materialize, scratch_scope
from tablewarden.sources.store import TableStore, get_output_store
from tablewarden.streaming.feed import CATCH_UP, BatchId, Feed, Pace, consume
from tablewarden.streaming.sinks import MergedTable, append_new_records

_AMOUNTS = ("quantity", "price", "discount_pct")

# The booking line columns needed to compute booking totals.
CHARGES = Table(
    "charges",
    BOOKING_LINES.only(["line_id", "booking_id", *_AMOUNTS]).fields,
    BOOKING_LINES.key,
)

# `amount` is stored unrounded.
BOOKING_TOTALS = Table(
    "booking_totals",
    (
        Field("booking_id", "bigint", required=True),
        Field("amount", "decimal(38,6)"),
        Field("line_count", "bigint"),
    ),
    key=("booking_id",),
)


def stream_line_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update each booking's line count and net amount in `booking_totals` from the desk log stream.

    The change with the highest `seq` wins for each line, even with out-of-order or duplicate
    delivery. Inserts and updates with a null or invalid amount go to `rejected_line_changes`.

    Each micro-batch recomputes the totals of the previous and new bookings of its changed lines.
    Totals are merged before lines, so a retried batch can still find the previous bookings.
    """
    input_store = TableStore(spark, data_dir)
    output_store = get_output_store(spark, out_dir)
    charges = MergedTable(output_store, CHARGES, CHARGES.name)
    totals = MergedTable(output_store, BOOKING_TOTALS, BOOKING_TOTALS.name)
    charges.create(input_store.read(BOOKING_LINES).select(*CHARGES.columns))
    totals.create(_compute_totals(charges.read()))

    def process_batch(batch: DataFrame, _: BatchId) -> None:
        with scratch_scope():
            batch = materialize(batch)
            rejected = batch.where("error_code IS NOT NULL")
            append_new_records(
                output_store, "rejected_line_changes", rejected, "logged_at"
            )
            changes = batch.where("error_code IS NULL").selectExpr(
                *CHARGES.columns, "seq AS version", "op = 'delete' AS deleted"
            )
            previous_ids = (
                charges.read()
                .join(changes, "line_id", "left_semi")
                .select("booking_id")
            )
            affected_ids = materialize(
                previous_ids.union(changes.select("booking_id")).dropna().distinct()
            )
            lines = lookup_join(
                charges.read(after=changes), affected_ids, "booking_id", "left_semi"
            )
            totals.merge(
                affected_ids.join(
                    _compute_totals(lines), "booking_id", "left"
                ).selectExpr(
                    "*",
                    f"{totals.next_version()}L AS version",
                    "line_count IS NULL AS deleted",
                )
            )
            charges.merge(changes)

    consume(
        Feed(input_store, DESK_LOG, _extract_line_changes),
        process_batch,
        output_store,
        "line_corrections",
        pace,
    )
    return totals.read().select(
        "booking_id", "line_count", to_money("amount").alias("net")
    )


def _extract_line_changes(log: DataFrame) -> DataFrame:
    error_code = first_error_code_sql(
        [not_null("null_amount", *_AMOUNTS), *BOOKING_LINES.rules]
    )
    return (
        filter_committed(log)
        .where(
            f"target_table = '{BOOKING_LINES.name}' AND op IN ('insert', 'update', 'delete')"
        )
        .where("line_id IS NOT NULL")
        .select("seq", "logged_at", "op", *BOOKING_LINES.columns)
        .withColumn("error_code", expr(f"if(op = 'delete', NULL, {error_code})"))
    )


def _compute_totals(lines: DataFrame) -> DataFrame:
    amounts = booking_amounts(lines.dropna(subset="booking_id"))
    return amounts.withColumn("amount", col("amount").cast("decimal(38,6)"))
