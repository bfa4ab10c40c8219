"""Jobs that build the access matrix and role-restricted extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, flatten, isnull, lit

from tablewarden.frames import create_local_dataframe, union_all
from tablewarden.operators.grants import (
    GRANT_KEY,
    get_active_roles,
    join_grants_to_catalog,
    get_effective_grants,
)
from tablewarden.operators.joins import lookup_join
from tablewarden.schema.hostel import HOSTEL_TABLES, STAFF
from tablewarden.schema.logs import ACCESS_LOG
from tablewarden.schema.registry import REGISTRY_TABLES
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store

DATABASES = {"hostel": HOSTEL_TABLES, "registry": REGISTRY_TABLES}


def granted_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grants in effect after all revokes, per grantee and scope, in re-issuable form.

    `column_list` is null for an object-level grant.
    """
    grants = get_effective_grants(TableStore(spark, data_dir).read(ACCESS_LOG))
    return (
        grants.groupBy(*GRANT_KEY, isnull("column_name").alias("whole"))
        .agg(expr("listagg(column_name, ', ') WITHIN GROUP (ORDER BY column_name)"))
        .drop("whole")
        .toDF("principal", "privilege", "db_name", "object_name", "column_list")
    )


def effective_privileges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `access_matrix`: each privilege that a user or role has on each declared column.

    `via_role` is true if the privilege comes only from the active role. DROP is excluded because
    it doesn't apply to columns.

    Each grantee's columns are collected into one array, bounded by the catalog size, and exploded
    only at the end. This avoids shuffling the matrix, which is by far the largest dataset here.
    """
    access_log = TableStore(spark, data_dir).read(ACCESS_LOG)
    grants = get_effective_grants(access_log).where("privilege != 'DROP'")
    granted_columns = materialize(
        join_grants_to_catalog(grants, build_column_catalog(spark))
        .groupBy("grantee", "privilege")
        .agg(expr("collect_set(struct(db_name, object_name, column_name)) AS columns"))
    )
    direct = granted_columns.selectExpr(
        "grantee AS principal", "privilege", "columns AS own"
    )
    members = lookup_join(
        get_active_roles(access_log),
        granted_columns,
        "role_name",
        "inner",
        to="grantee",
    )
    inherited = members.selectExpr("principal", "privilege", "columns AS inherited")
    privileges = (
        union_all([direct, inherited])
        .groupBy("principal", "privilege")
        .agg(
            *(flatten(collect_list(name)).alias(name) for name in ("own", "inherited"))
        )
    )
    unpivot_expr = "stack(2, own, false, array_except(inherited, own), true) AS (columns, via_role)"
    matrix = privileges.selectExpr("principal", "privilege", unpivot_expr).selectExpr(
        "principal", "inline(columns)", "privilege", "via_role"
    )
    return get_output_store(spark, out_dir).write("access_matrix", matrix)


def staff_role_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roles: Sequence[str] = ("front_desk", "management"),
) -> DataFrame:
    """Write `staff_for_<role>` with only the columns that the role's direct grants let it read.

    Returns the union of all extracts, with nulls in the columns that a role can't read. A role with
    no readable columns gets an empty extract, which overwrites any previous one.
    """
    db = TableStore(spark, data_dir)
    role_statements = db.read(ACCESS_LOG).where(col("principal").isin(*roles))
    # Safe to collect: at most one row per role and declared column.
    readable_columns = set(
        join_grants_to_catalog(
            get_effective_grants(role_statements), build_column_catalog(spark)
        )
        .where(
            f"privilege = 'SELECT' AND db_name = 'hostel' AND object_name = '{STAFF.name}'"
        )
        .select("grantee", "column_name")
        .distinct()
        .collect()
    )

    staff = db.read(STAFF)
    extracts = {}
    for role in roles:
        columns = [name for name in STAFF.columns if (role, name) in readable_columns]
        extract = staff.select(lit(role).alias("role_name"), *columns)
        extracts[f"staff_for_{role}"] = extract if columns else extract.limit(0)
    written = get_output_store(spark, out_dir).write_all(extracts)
    full_schema_df = create_local_dataframe(spark, [], f"role_name string, {STAFF.ddl}")
    return union_all([full_schema_df, *written.values()])


def build_column_catalog(spark: SparkSession) -> DataFrame:
    """Return one row per declared column in the hostel and registry databases."""
    columns = [
        (database, table.name, column)
        for database, tables in DATABASES.items()
        for table in tables
        for column in table.columns
    ]
    return create_local_dataframe(
        spark, columns, "db_name string, object_name string, column_name string"
    )
