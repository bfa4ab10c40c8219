"""Point-in-time audit of logged requests against the access rules in effect at request time.

Each as-of lookup carries the previous value forward through the log. This spreads a skewed user or
role across many tasks and avoids joining each request to the full history of a grant.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tablewarden.frames import union_all
from tablewarden.operators.grants import (
    GRANT_KEY,
    GRANTEES_SQL,
    extract_grant_statements,
    summarize_grants,
    authorize_requests,
    explode_scopes,
)
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import with_previous_value
from tablewarden.schema.logs import ACCESS_LOG
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore


def access_request_audit_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorize each request using only the access rules logged before it.

    A result that differs from `access_request_audit` means that a later grant, revoke or role
    change would now allow or deny the request.
    """
    access_log = TableStore(spark, data_dir).read(ACCESS_LOG)
    statements = extract_grant_statements(access_log)
    grant_columns = [*GRANT_KEY, "column_name"]
    ever_granted = materialize(
        statements.where("granted").select(*grant_columns).distinct()
    )
    grantee_requests = _with_role_at_request_time(access_log).withColumn(
        "grantee", expr(GRANTEES_SQL)
    )
    # Join fan-out is bounded: a scope has at most one table-level grant and one grant per column.
    grant_lookups = lookup_join(
        explode_scopes(grantee_requests), ever_granted, GRANT_KEY, "inner"
    ).select(*grant_columns, "seq")

    timeline = union_all([statements, grant_lookups]).select(
        struct(*grant_columns).alias("grant"), "seq", "granted"
    )
    active_grants = (
        with_previous_value(timeline, "grant", ["seq"], col("granted"), "stood")
        .where("granted IS NULL AND stood")
        .select("seq", "grant.column_name")
    )
    requests = access_log.where("verb = 'request'")
    return authorize_requests(
        requests.join(summarize_grants(active_grants, ["seq"]), "seq", "left")
    )


def _with_role_at_request_time(access_log: DataFrame) -> DataFrame:
    """Return requests with `role_name` set to the default role, if it was assigned by then."""
    first_assignments = (
        access_log.where("verb = 'add_role'")
        .groupBy("principal", "role_name")
        .agg(F.min("seq").alias("given_at"))
    )
    timeline = access_log.where("verb IN ('request', 'default_role')")
    # Wrap the role in a struct so that clearing the default role isn't skipped as a null value.
    default_role = expr("if(verb = 'default_role', struct(role_name), NULL)")
    requests = (
        with_previous_value(timeline, "principal", ["seq"], default_role, "chosen")
        .where("verb = 'request'")
        .withColumn("role_name", col("chosen.role_name"))
    )
    joined = lookup_join(
        requests, materialize(first_assignments), ["principal", "role_name"]
    )
    return joined.withColumn("role_name", expr("if(given_at < seq, role_name, NULL)"))
