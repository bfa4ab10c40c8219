"""Helpers for evaluating and reporting the outcome of replayed statements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tablewarden.frames import Tables
from tablewarden.operators.constraints import first_error_code_sql, flag_orphans
from tablewarden.operators.ordering import as_of_join
from tablewarden.schema.model import ForeignKey, Rule

STATEMENT_COLUMNS = ["seq", "txn_id", "target_table", "op"]
IS_APPLIED = "verdict = 'applied'"


def with_verdict(
    statements: DataFrame, match_condition: str, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add `verdict` and `error_code` columns to the statements.

    `match_condition` is a SQL predicate that is true when a statement's target row exists. A
    non-insert statement that matches no row is `no_match`. Any other statement is `refused` with
    the error code of the first rule it violates, or `applied` if it violates none.
    """
    no_match_condition = f"op != 'insert' AND NOT ({match_condition})"
    error_code = expr(f"if({no_match_condition}, NULL, {first_error_code_sql(rules)})")
    verdict = expr(
        f"if({no_match_condition}, 'no_match', if(error_code IS NULL, 'applied', 'refused'))"
    )
    return statements.withColumn("error_code", error_code).withColumn(
        "verdict", verdict
    )


def outcomes(evaluated_df: DataFrame, record_id: str) -> DataFrame:
    """Select the replay output columns from evaluated statements."""
    return evaluated_df.selectExpr(
        *STATEMENT_COLUMNS, f"{record_id} AS record_id", "verdict", "error_code"
    )


def flag_missing_parent(
    statements: DataFrame,
    foreign_key: ForeignKey,
    tables: Tables,
    applied_parent_statements: DataFrame,
) -> DataFrame:
    """Flag statements whose parent row is missing as of their `seq`.

    The flag column is named after the foreign key.
    """
    parent_history = applied_parent_statements.selectExpr(
        f"{foreign_key.parent.id} AS {foreign_key.column}",
        "seq",
        "op = 'delete' AS _is_gone",
    )
    joined_df = as_of_join(
        flag_orphans(statements, [foreign_key], tables),
        parent_history,
        foreign_key.column,
        "seq",
        "_is_gone",
    )
    return joined_df.withColumn(
        foreign_key.name, coalesce("_is_gone", foreign_key.name)
    ).drop("_is_gone")


def symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows present in exactly one DataFrame. Both inputs must be deduplicated."""
    return (
        left_df.union(right_df)
        .groupBy(*left_df.columns)
        .count()
        .where("count = 1")
        .drop("count")
    )


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows. Both inputs must be deduplicated."""
    return symmetric_difference(left_df, right_df).isEmpty()
