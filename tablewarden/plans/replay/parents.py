"""Replay statements on guests, countries and services, which no other table can block.

A row always exists after an insert with an id, even one rejected as a duplicate, and never exists
after a delete. The previous insert or delete therefore determines whether a statement's row exists,
so no sequential processing is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tablewarden.frames import Tables, union_all
from tablewarden.operators.changes import apply_changes, with_defaults
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import with_previous_value
from tablewarden.plans.replay.verdicts import (
    IS_APPLIED,
    STATEMENT_COLUMNS,
    outcomes,
    with_verdict,
)
from tablewarden.schema import codes
from tablewarden.schema.hostel import COUNTRIES, GUESTS, SERVICES
from tablewarden.schema.model import Rule, Table, not_null
from tablewarden.sources.scratch import materialize

PARENT_TABLES = (COUNTRIES, SERVICES, GUESTS)
_PARENT_TABLE_NAMES = [table.name for table in PARENT_TABLES]

_ROW_EXISTS = "coalesce(existed, stored, false)"
_RULES = (
    not_null("null_id", "id"),
    Rule("id_taken", f"op = 'insert' AND {_ROW_EXISTS}", codes.DUPLICATE_KEY),
)


class ParentReplay:
    """Evaluate statements on the three parent tables and expose their verdicts and effects."""

    def __init__(self, statements: DataFrame, tables: Tables) -> None:
        self._tables = tables
        id_cases = " ".join(
            f"WHEN '{table.name}' THEN {table.id}" for table in PARENT_TABLES
        )
        parent_statements = statements.where(
            col("target_table").isin(_PARENT_TABLE_NAMES)
        ).selectExpr(
            *STATEMENT_COLUMNS,
            *GUESTS.values,
            f"CASE target_table {id_cases} END AS id",
        )
        stored_keys = union_all(
            tables[table.name].selectExpr(
                f"'{table.name}' AS target_table", f"{table.id} AS id"
            )
            for table in PARENT_TABLES
        )
        join_keys = ["target_table", "id"]
        referenced_keys = (
            parent_statements.select(*join_keys)
            .distinct()
            .join(stored_keys, join_keys)
            .withColumn("stored", lit(True))
        )
        joined = lookup_join(
            parent_statements, materialize(referenced_keys), join_keys
        ).withColumn("row", struct(*join_keys))
        exists_after = expr("if(op = 'update' OR id IS NULL, NULL, op = 'insert')")
        with_prior_state = with_previous_value(
            joined, "row", ["seq"], exists_after, "existed"
        )
        self._judged = materialize(with_verdict(with_prior_state, _ROW_EXISTS, _RULES))

    def outcomes(self) -> DataFrame:
        """Return the verdict for each statement."""
        return outcomes(self._judged, "id")

    def applied(self, table: Table) -> DataFrame:
        """Return the statements that were applied to `table`."""
        table_statements = self._judged.where(
            f"{IS_APPLIED} AND target_table = '{table.name}'"
        )
        return table_statements.withColumnRenamed("id", table.id)

    def remaining(self, table: Table) -> DataFrame:
        """Return the rows of `table` after the replay."""
        changes = with_defaults(self.applied(table), table).selectExpr(
            *table.columns, "seq", "op = 'delete' AS deleted"
        )
        return apply_changes(self._tables[table.name], changes, table).select(
            *table.columns
        )

    def cleared(self, child_df: DataFrame, child_table: Table) -> DataFrame:
        """Apply ON DELETE SET NULL to final child rows whose parent was deleted after `written_at`.

        `written_at` is the `seq` of the row's last write, or null if the replay never wrote it.
        """
        joined, fk_columns = child_df, {}
        for fk in child_table.links_into(_PARENT_TABLE_NAMES):
            deletes = self.applied(fk.parent).where("op = 'delete'")
            latest_deletes = (
                deletes.groupBy(fk.parent.id).max("seq").toDF(fk.column, fk.name)
            )
            joined = lookup_join(
                joined, materialize(latest_deletes), fk.column, keys_from=child_df
            )
            keep_reference = f"{fk.name} IS NULL OR {fk.name} < written_at"
            fk_columns[fk.column] = expr(f"if({keep_reference}, {fk.column}, NULL)")
        return joined.withColumns(fk_columns).select(*child_table.columns)
