"""Audit logged requests against the final state of the access rules.

Requests are deduplicated by target before they are joined to the grants, so a user who sends a
third of all requests doesn't skew the join.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators.grants import (
    GRANT_KEY,
    get_active_roles,
    summarize_grants,
    authorize_requests,
    get_effective_grants,
    explode_grantees,
    explode_scopes,
)
from tablewarden.operators.joins import lookup_join
from tablewarden.schema.logs import ACCESS_LOG
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore

_REQUEST_KEY_COLUMNS = ["principal", "privilege", "db_name", "object_name"]


def access_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every request `allowed`, `table_denied` or `column_denied`, with its error code."""
    access_log = TableStore(spark, data_dir).read(ACCESS_LOG)
    requests = access_log.where("verb = 'request'")
    targets = explode_grantees(
        requests.select(*_REQUEST_KEY_COLUMNS).distinct(), get_active_roles(access_log)
    )
    grant_summary = summarize_grants(
        explode_scopes(targets).join(get_effective_grants(access_log), GRANT_KEY),
        _REQUEST_KEY_COLUMNS,
    )
    return authorize_requests(
        lookup_join(requests, materialize(grant_summary), _REQUEST_KEY_COLUMNS)
    )


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective grants that no request used, as candidates for revocation."""
    access_log = TableStore(spark, data_dir).read(ACCESS_LOG)
    requests = access_log.where("verb = 'request'")
    # A request uses the grants on each column that it lists, plus any object-level grants.
    explode_expr = (
        "explode(array_union(coalesce(column_names, array()), array(string(NULL))))"
    )
    requested_columns = requests.selectExpr(
        *_REQUEST_KEY_COLUMNS, f"{explode_expr} AS column_name"
    ).distinct()
    grants = materialize(get_effective_grants(access_log))
    requested_scopes = explode_scopes(
        explode_grantees(requested_columns, get_active_roles(access_log))
    ).select(*grants.columns)
    # Intersect first to drop the many scopes with no matching grant before the shuffle.
    unused = grants.subtract(requested_scopes.intersect(grants))
    return unused.toDF(
        "principal", "privilege", "db_name", "object_name", "column_name"
    )
