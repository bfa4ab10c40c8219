"""Schema changes: alter a text column's length, nullability or collation, or add a unique key."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablewarden.frames import run_concurrently, union_all
from tablewarden.functions.collation import COLLATIONS
from tablewarden.operators.changes import alter_column, with_defaults
from tablewarden.operators.constraints import verify_constraints
from tablewarden.operators.dedup import with_collation_group
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.sequential import (
    DEFAULT_SLICE_CONFIG,
    SliceConfig,
    latest_change,
    process_sequentially,
)
from tablewarden.plans.changes.log import get_committed_statements
from tablewarden.schema import codes
from tablewarden.schema.hostel import GUESTS, STAFF
from tablewarden.schema.logs import CHANGE_LOG
from tablewarden.schema.model import Field, Table, not_null
from tablewarden.schema.registry import ADDRESSES, PERSONS
from tablewarden.sources.backup import build_table_metadata
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store

TEXT_COLUMN_CHANGES = {
    ADDRESSES: {"column": "postcode", "max_length": 10, "required": True},
    PERSONS: {"column": "email", "max_length": 255, "required": True},
    GUESTS: {"column": "last_name", "max_length": 50, "collation": "phonebook"},
}

STAFF_WITH_UNIQUE_LOGIN = replace(
    STAFF,
    unique=(("login_name",),),
    rules=(not_null("null_value", "staff_id", "login_name"),),
)

_CANDIDATE_COLUMNS = ("origin", "offer_id", "staff_id", "login_name")
_HAS_REQUIRED_FIELDS = "staff_id IS NOT NULL AND login_name IS NOT NULL"


def alter_text_column(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ADDRESSES.name,
    column: str = "postcode",
    max_length: int | None = None,
    required: bool = False,
    collation: str = "unicode",
) -> DataFrame:
    """Rewrite any table with a new length, nullability and collation for one text column.

    Values are never truncated or normalized. Rows that violate the new definition go to
    `<table>_<column>_quarantine` with their `old_value` and `error_code`. The definition is stored
    in the column metadata and applies to comparisons whenever the table is read by name.

    Returns the rows of both tables. Accepted rows include an `equal_rows` count under the new
    collation.
    """
    if collation not in COLLATIONS:
        raise ValueError(f"The collation must be one of {', '.join(COLLATIONS)}")
    field = Field(column, "string", required, max_length, collation=collation)
    df = TableStore(spark, data_dir).read(table)
    out = get_output_store(spark, out_dir)
    altered = alter_column(df, field)
    accepted = altered.where("error_code IS NULL").select(*df.columns)
    quarantine_name = f"{table}_{column}_quarantine"
    out.write_all(
        {table: accepted, quarantine_name: altered.where("error_code IS NOT NULL")}
    )
    return union_all(
        [with_collation_group(out.read(table), column), out.read(quarantine_name)]
    )


def text_columns_alter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Constrain the postcode, email and last name columns, and return the outcome for each row."""
    out = get_output_store(spark, out_dir)

    def alter_table(table: Table) -> DataFrame:
        change = TEXT_COLUMN_CHANGES[table]
        altered = alter_text_column(
            spark, data_dir, out.root.path, table=table.name, **change
        )
        return altered.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS record_id",
            "error_code",
            f"{change['column']} AS new_value",
            "equal_rows",
        )

    return union_all(run_concurrently(spark, alter_table, TEXT_COLUMN_CHANGES))


def staff_unique_login(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slicing: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Enforce unique login names, under their collation, across existing staff and logged inserts.

    Existing rows are validated in id order, then inserts in `seq` order. A candidate is rejected if
    its id or login is null or already belongs to an accepted row, which `holder_id` identifies.
    Rejected candidates don't reserve their id or login. Writes `staff`, its table metadata, and
    `refused_staff`, which excludes secrets.
    """
    db = TableStore(spark, data_dir)
    inserts = get_committed_statements(db.read(CHANGE_LOG), STAFF, "insert").selectExpr(
        "seq",
        "staff_id",
        "login_name",
        "new_secret AS secret_value",
        "logged_at AS updated_at",
    )
    candidates = union_all(
        df.selectExpr(
            f"'{table.name}' AS origin", f"{table.id} AS offer_id", *STAFF.columns
        )
        for table, df in [
            (STAFF, db.read(STAFF)),
            (CHANGE_LOG, with_defaults(inserts.distinct(), STAFF)),
        ]
    )
    keys = with_collation_group(candidates.select(*_CANDIDATE_COLUMNS), "login_name")
    validated = materialize(_validate_candidates(materialize(keys), slicing))

    accepted = candidates.join(
        validated.where("verdict = 'stored'"), ["origin", "offer_id"], "left_semi"
    )
    error_code_expr = f"if(verdict = 'null_value', {codes.NULL_VALUE}, {codes.DUPLICATE_KEY}) AS error_code"
    with get_output_store(spark, out_dir).draft() as draft:
        tables = {
            STAFF.name: accepted.select(*STAFF.columns),
            "staff_declaration": build_table_metadata(spark, [STAFF_WITH_UNIQUE_LOGIN]),
            "refused_staff": validated.where("verdict != 'stored'").selectExpr(
                "*", error_code_expr
            ),
        }
        verify_constraints(draft.write_all(tables), [STAFF_WITH_UNIQUE_LOGIN])
    return validated


def _validate_candidates(candidates: DataFrame, slicing: SliceConfig) -> DataFrame:
    """Return each candidate with its `verdict` and the `holder_id` of any conflicting row.

    Existing ids are unique, so among existing rows the lowest id keeps each login. Only inserts
    need sequential processing.
    """

    def reserve_keys(
        id_holder: int | None, login_holder: int | None, staff_id: int
    ) -> tuple[int | None, ...]:
        return (
            (staff_id, staff_id)
            if id_holder is None and login_holder is None
            else (id_holder, login_holder)
        )

    existing = candidates.where(f"{_HAS_REQUIRED_FIELDS} AND origin = '{STAFF.name}'")
    login_holders = materialize(
        existing.groupBy("spelling").agg(F.min("staff_id").alias("target_state"))
    )
    reserved_keys = login_holders.selectExpr(
        "explode(array('id ' || target_state, 'login ' || spelling)) AS key",
        "target_state AS state",
    )
    inserts = candidates.where(
        f"{_HAS_REQUIRED_FIELDS} AND origin != '{STAFF.name}'"
    ).selectExpr(
        "*",
        "offer_id AS seq",
        "'id ' || staff_id AS source",
        "'login ' || spelling AS target",
        "staff_id AS argument",
    )
    conflicting_id = expr("nullif(target_state, staff_id)")
    checked_dfs = [
        lookup_join(existing, login_holders, "spelling").withColumn(
            "target_state", conflicting_id
        ),
        process_sequentially(
            inserts, reserved_keys, reserve_keys, latest_change(), slicing
        ),
        candidates.where(f"NOT ({_HAS_REQUIRED_FIELDS})"),
    ]
    verdict_expr = f"""CASE
        WHEN NOT ({_HAS_REQUIRED_FIELDS}) THEN 'null_value'
        WHEN source_state IS NOT NULL THEN 'repeated_id'
        WHEN target_state IS NOT NULL THEN 'repeated_login'
        ELSE 'stored' END AS verdict"""
    holder_expr = "coalesce(source_state, target_state) AS holder_id"
    return union_all(checked_dfs).selectExpr(
        *_CANDIDATE_COLUMNS, verdict_expr, holder_expr
    )
