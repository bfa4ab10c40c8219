"""Roll-forward recovery of stored bookings by replaying the change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablewarden.functions.dates import wall_clock
from tablewarden.functions.money import MONEY_TYPE, money_or_zero
from tablewarden.operators.changes import apply_changes
from tablewarden.operators.constraints import flag_orphans, build_foreign_key_rules
from tablewarden.operators.dedup import get_first_per_key
from tablewarden.operators.joins import lookup_join
from tablewarden.plans.changes.log import get_booking_changes, filter_committed
from tablewarden.plans.reports.amounts import booking_amounts, aggregate_monthly_amounts
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, COUNTRIES, GUESTS
from tablewarden.schema.logs import CHANGE_LOG
from tablewarden.sources.store import TableStore, get_output_store

INCIDENT_TIME = datetime(2026, 6, 8, 14)


def booking_point_in_time_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    before: datetime = INCIDENT_TIME,
) -> DataFrame:
    """Recover and write bookings by replaying changes logged before `before` onto the backup.

    `last_seq` identifies the last change applied to each row, or is null for rows from the backup.
    """
    recovered = _recover_bookings(TableStore(spark, data_dir), before)
    get_output_store(spark, out_dir).write(
        BOOKINGS.name, recovered.select(*BOOKINGS.columns)
    )
    return recovered.withColumnRenamed("seq", "last_seq")


def recovery_revenue_impact(
    spark: SparkSession, data_dir: str, *, before: datetime = INCIDENT_TIME
) -> DataFrame:
    """Compare net revenue per arrival month between the backup and the recovered state."""
    db = TableStore(spark, data_dir)
    amounts = booking_amounts(db.read(BOOKING_LINES))
    backup = aggregate_monthly_amounts(db.read(BOOKINGS), amounts)
    recovered = aggregate_monthly_amounts(_recover_bookings(db, before), amounts)
    return (
        backup.selectExpr("arrival_month", "amount AS backup", "NULL AS recovered")
        .union(recovered.selectExpr("arrival_month", "NULL", "amount"))
        .groupBy("arrival_month")
        .agg(
            money_or_zero(F.sum("backup")).alias("backup_net"),
            money_or_zero(F.sum("recovered")).alias("recovered_net"),
        )
        .withColumn("difference", expr("recovered_net - backup_net").cast(MONEY_TYPE))
    )


def committed_transactions_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the logged booking changes atomically per transaction.

    A transaction is applied only if all its rows committed and every booking it writes is valid.
    The rest are written to `refused_transactions`, with the first failing row and the `reason`.
    """
    db = TableStore(spark, data_dir)
    change_log = db.read(CHANGE_LOG)
    writes = change_log.where(
        f"target_table = '{BOOKINGS.name}' AND op IN ('insert', 'update')"
    )
    parents = db.read_all([GUESTS, COUNTRIES])
    flagged = flag_orphans(filter_committed(writes), BOOKINGS.foreign_keys, parents)
    rules = [*BOOKINGS.rules, *build_foreign_key_rules(BOOKINGS)]
    when_clauses = " ".join(
        f"WHEN {rule.broken_when} THEN '{rule.name}'" for rule in rules
    )
    violations = (
        change_log.where("NOT (outcome <=> 'commit')")
        .selectExpr("txn_id", "seq", "'not_committed' AS reason")
        .union(flagged.selectExpr("txn_id", "seq", f"CASE {when_clauses} END"))
        .where("reason IS NOT NULL")
    )

    with get_output_store(spark, out_dir).draft() as staging:
        rejected = staging.write(
            "refused_transactions", get_first_per_key(violations, ["txn_id"], "seq")
        )
        changes = lookup_join(
            get_booking_changes(change_log, "txn_id"), rejected, "txn_id", "left_anti"
        )
        updated = apply_changes(db.read(BOOKINGS), changes, BOOKINGS)
        staging.write(BOOKINGS.name, updated.select(*BOOKINGS.columns))
    return updated.select(*BOOKINGS.columns, "txn_id")


def _recover_bookings(db: TableStore, before: datetime) -> DataFrame:
    replay_log = filter_committed(db.read(CHANGE_LOG)).where(
        col("logged_at") < wall_clock(before)
    )
    return apply_changes(db.read(BOOKINGS), get_booking_changes(replay_log), BOOKINGS)
