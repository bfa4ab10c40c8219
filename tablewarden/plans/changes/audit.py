"""Audit trail for password changes. Entries record that a secret changed, never its value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tablewarden.operators.changes import assign_ids
from tablewarden.operators.dedup import get_last_per_key
from tablewarden.operators.ordering import top
from tablewarden.plans.changes.log import get_committed_statements
from tablewarden.schema.hostel import AUDIT_LOG, STAFF
from tablewarden.schema.logs import CHANGE_LOG
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store


def build_audit_entries(updates: DataFrame) -> DataFrame:
    """Build an audit entry, with its `seq`, for each staff update that changes the secret.

    The comparison is bytewise and null-safe, so a change of case counts as a change.
    """
    return updates.where(
        "staff_id IS NOT NULL AND NOT (old_secret <=> new_secret)"
    ).selectExpr(
        "seq",
        f"'{STAFF.name}' AS table_name",
        "staff_id AS record_id",
        "'PASSWORD_CHANGED' AS action_name",
        "string(NULL) AS old_value",
        "string(NULL) AS new_value",
        "logged_at AS changed_at",
    )


def get_new_audit_entries(
    entries: DataFrame, audit_log: DataFrame, order_by: str
) -> DataFrame:
    """Return the entries whose `seq` isn't in the audit log yet, with ids following its last id."""
    new_entries = assign_ids(
        entries.join(audit_log, "seq", "left_anti"), audit_log, AUDIT_LOG, [order_by]
    )
    return new_entries.select(*AUDIT_LOG.columns)


def recent_audit_entries(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the latest `count` password changes in the change log."""
    updates = get_committed_statements(
        TableStore(spark, data_dir).read(CHANGE_LOG), STAFF, "update"
    )
    return top(
        build_audit_entries(updates).distinct(),
        [desc("changed_at"), desc("seq")],
        count,
    )


def secret_audit_from_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append an entry to `audit_log` for each secret that differs after the logged updates.

    Only the before and after snapshots are compared, so a reverted change produces no entry.
    Statements already in the audit log are skipped. Returns this batch's entries.
    """
    db = TableStore(spark, data_dir)
    out = get_output_store(spark, out_dir)
    updates = get_committed_statements(db.read(CHANGE_LOG), STAFF, "update")
    new_secrets = updates.select("staff_id", "seq", "new_secret", "logged_at")
    after = get_last_per_key(new_secrets, STAFF.key, "seq")
    before = db.read(STAFF).selectExpr("staff_id", "secret_value AS old_secret")

    entries = materialize(build_audit_entries(before.join(after, "staff_id")))
    out.append(
        AUDIT_LOG.name,
        get_new_audit_entries(entries, out.read_or_empty(AUDIT_LOG), "record_id"),
    )
    return out.read(AUDIT_LOG).join(entries, "seq", "left_semi").drop("seq")
