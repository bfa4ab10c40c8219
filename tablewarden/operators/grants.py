"""Access control analysis: effective grants, their grantees and the objects they cover.

This module analyses an access log. It does not enforce permissions, since anyone with the Spark
session can read the files. Names must match exactly, and nulls never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode_outer, expr, max_by

from tablewarden.schema import codes

# The table privileges that ALL expands to.
ALL_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "DROP")
ACCESS_CONTROL_VERBS = ("grant", "revoke", "add_role", "default_role")

# Columns that identify a grant. The database and object scopes may each be the wildcard `*`.
GRANT_KEY = ["grantee", "privilege", "db_scope", "object_scope"]

# One row per grantee whose grants apply to a principal: the principal itself and its active role.
GRANTEES_SQL = "explode(array_compact(array(principal, nullif(role_name, principal))))"


def extract_grant_statements(
    access_log: DataFrame, all_privileges: Sequence[str] = ALL_PRIVILEGES
) -> DataFrame:
    """Return one row per grant or revoke, privilege and column, with `seq`, `granted` and scope."""
    all_privileges_sql = ", ".join(f"'{privilege}'" for privilege in all_privileges)
    return (
        access_log.where("verb IN ('grant', 'revoke')")
        .dropna(subset=["privilege", "db_name", "object_name"])
        .selectExpr(
            "seq",
            "verb = 'grant' AS granted",
            "principal AS grantee",
            f"explode(if(privilege = 'ALL', array({all_privileges_sql}), array(privilege))) AS privilege",
            "db_name AS db_scope",
            "object_name AS object_scope",
            "column_names",
        )
        .withColumn("column_name", explode_outer("column_names"))
        .where("column_name IS NOT NULL OR coalesce(array_size(column_names), 0) = 0")
        .drop("column_names")
    )


def get_effective_grants(
    access_log: DataFrame, all_privileges: Sequence[str] = ALL_PRIVILEGES
) -> DataFrame:
    """Return `GRANT_KEY` and `column_name` (null at object level) for each effective grant.

    The latest statement on exactly the same scope takes precedence, so a revoke only cancels
    grants at its own level.
    """
    return (
        extract_grant_statements(access_log, all_privileges)
        .groupBy(*GRANT_KEY, "column_name")
        .agg(max_by("granted", "seq").alias("stands"))
        .where("stands")
        .drop("stands")
    )


def get_active_roles(access_log: DataFrame) -> DataFrame:
    """Return each `principal` and its latest default `role_name`, if it was assigned that role."""
    default_roles = (
        access_log.where("verb = 'default_role'")
        .groupBy("principal")
        .agg(max_by("role_name", "seq").alias("role_name"))
    )
    assigned_roles = (
        access_log.where("verb = 'add_role'").select(*default_roles.columns).distinct()
    )
    return default_roles.join(assigned_roles, default_roles.columns, "left_semi")


def explode_grantees(df: DataFrame, roles: DataFrame) -> DataFrame:
    """Explode each row into one row per `grantee` whose grants apply to its principal."""
    return df.join(roles, "principal", "left").selectExpr(
        *df.columns, f"{GRANTEES_SQL} AS grantee"
    )


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per scope that covers its database and object (at most four).

    Enumerating the wildcard scopes turns pattern matching into an equi-join.
    """
    scopes_sql = ", ".join(
        f"struct({database} AS db_scope, {table} AS object_scope)"
        for database in ("db_name", "'*'")
        for table in ("object_name", "'*'")
    )
    non_null_df = df.dropna(subset=["db_name", "object_name"])
    return non_null_df.selectExpr("*", f"inline(array_distinct(array({scopes_sql})))")


def join_grants_to_catalog(grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join grants to the catalog rows (`db_name`, `object_name`, `column_name`) they cover.

    The catalog comes from table declarations and doesn't grow with the data, so it is broadcast.
    """
    return (
        grants.withColumnRenamed("column_name", "column_scope")
        .join(broadcast(explode_scopes(catalog)), ["db_scope", "object_scope"])
        .where("column_scope IS NULL OR column_scope = column_name")
        .select("grantee", "privilege", *catalog.columns)
    )


def summarize_grants(
    matching_grants: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each group into a table-level grant flag (`whole`) and a set of `granted` columns.

    Each group belongs to a single table, so the set is bounded by that table's column count.
    """
    return matching_grants.groupBy(*group_cols).agg(
        expr("any(column_name IS NULL) AS whole"),
        expr("collect_set(column_name) AS granted"),
    )


def authorize_requests(requests: DataFrame) -> DataFrame:
    """Return `seq`, `principal`, `verdict` and `error_code` for each request.

    The requests must already be joined to their grant summary.
    """
    error_code_sql = f"""CASE
        WHEN whole IS NULL THEN {codes.TABLE_DENIED}
        WHEN whole THEN NULL
        WHEN size(column_names) > 0 AND size(array_except(column_names, granted)) = 0 THEN NULL
        ELSE {codes.COLUMN_DENIED} END AS error_code"""
    verdict_sql = f"""CASE error_code
        WHEN {codes.TABLE_DENIED} THEN 'table_denied'
        WHEN {codes.COLUMN_DENIED} THEN 'column_denied'
        ELSE 'allowed' END AS verdict"""
    error_codes_df = requests.selectExpr("seq", "principal", error_code_sql)
    return error_codes_df.selectExpr("seq", "principal", verdict_sql, "error_code")
