"""Effective privileges on report views and routines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, every, lit, struct

from tablewarden.frames import create_local_dataframe, union_all
from tablewarden.operators.grants import (
    get_active_roles,
    get_effective_grants,
    explode_scopes,
)
from tablewarden.operators.joins import lookup_join
from tablewarden.schema.logs import ACCESS_EVENTS, ACCESS_LOG
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store

# Hostel reports, keyed by the privilege required to access them.
REPORTS_BY_PRIVILEGE = {
    "SELECT": ("booking_overview", "booking_revenue", "top_services"),
    "EXECUTE": ("month_detail", "revenue_summary", "booking_net"),
}


def view_routine_privileges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `report_access`: the reports each user or role can access after applying both logs.

    `column_name` is null if a grant covers the whole report. Otherwise, a view has one row per
    granted column. `via_role` is true if the privilege comes only from the active role.
    """
    db = TableStore(spark, data_dir)
    history = union_all(
        db.read(log).withColumn("seq", struct(lit(log_index).alias("log"), "seq"))
        for log_index, log in enumerate((ACCESS_LOG, ACCESS_EVENTS))
    )
    reports = [
        ("hostel", name, privilege)
        for privilege, names in REPORTS_BY_PRIVILEGE.items()
        for name in names
    ]
    catalog = create_local_dataframe(
        spark, reports, "db_name string, object_name string, privilege string"
    )
    access_columns = ["object_name", "column_name", "privilege"]
    direct = materialize(
        get_effective_grants(history, all_privileges=tuple(REPORTS_BY_PRIVILEGE))
        .join(
            broadcast(explode_scopes(catalog)),
            ["db_scope", "object_scope", "privilege"],
        )
        .where("column_name IS NULL OR privilege = 'SELECT'")
        .select("grantee", *access_columns)
        .distinct()
    )
    inherited = lookup_join(
        get_active_roles(history), direct, "role_name", "inner", to="grantee"
    )
    all_grants = direct.selectExpr(
        "grantee AS principal", *access_columns, "false AS via_role"
    ).union(inherited.selectExpr("principal", *access_columns, "true AS via_role"))
    privileges = all_grants.groupBy("principal", *access_columns).agg(
        every("via_role").alias("via_role")
    )
    object_grants = privileges.where("column_name IS NULL")
    column_grants = privileges.where("column_name IS NOT NULL")
    column_only_grants = column_grants.join(
        object_grants, ["principal", "object_name"], "left_anti"
    )
    return get_output_store(spark, out_dir).write(
        "report_access", object_grants.unionByName(column_only_grants)
    )
