"""Insert, upsert, update, delete and alter, as transformations that return the new table.

A batch is first reduced to one row per key and materialized. The planner then knows its actual
size, so a small batch is broadcast and at most the keys of the target table are shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from tablewarden.frames import Tables
from tablewarden.operators.constraints import (
    first_error_code_sql,
    flag_orphans,
    build_foreign_key_rules,
)
from tablewarden.operators.dedup import get_first_per_key, get_last_per_key
from tablewarden.operators.joins import with_membership_flag, lookup_join
from tablewarden.operators.ordering import (
    SortOrder,
    with_row_number,
    with_previous_value,
)
from tablewarden.schema import codes
from tablewarden.schema.model import Field, Rule, Table, not_null, within_lengths
from tablewarden.sources.scratch import materialize


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types. Missing columns get their default; nulls stay null."""
    input_columns = set(df.columns)
    cast_exprs = [
        f"cast({field.name if field.name in input_columns else field.default} AS {field.type})"
        f" AS {field.name}"
        for field in table.fields
    ]
    return df.selectExpr(
        *cast_exprs, *(name for name in df.columns if name not in table.columns)
    )


def get_rows_to_insert(
    target: DataFrame, batch: DataFrame, table: Table, order_by: str
) -> DataFrame:
    """Return the rows an INSERT IGNORE would add: the first row for each key not in `target`."""
    deduplicated = get_first_per_key(batch, table.key, order_by)
    return materialize(deduplicated.join(target, list(table.key), "left_anti"))


def insert(target: DataFrame, new_rows: DataFrame, table: Table) -> DataFrame:
    """Append the new rows to the table and flag them as `inserted`. Keys are not checked."""
    return target.selectExpr(*table.columns, "false AS inserted").union(
        with_defaults(new_rows, table).selectExpr(*table.columns, "true AS inserted")
    )


def validate_inserts(
    target: DataFrame, batch: DataFrame, table: Table, order_by: str, parents: Tables
) -> DataFrame:
    """Add the `error_code` that each row would get as a single-row insert, or null if accepted.

    Rules are checked first, then the primary key, then foreign keys. A rejected row doesn't reserve
    its id, so each id goes to the first row that has no other violation.
    """
    flagged = flag_orphans(batch, table.foreign_keys, parents)
    is_valid = f"{first_error_code_sql([*table.rules, *build_foreign_key_rules(table)])} IS NULL"
    batch_ids = flagged.selectExpr(
        table.id, f"if({is_valid}, {order_by}, NULL) AS claim", "true AS offered"
    )
    existing_ids = target.selectExpr(table.id, "NULL AS claim", "false AS offered")
    conflicts = (
        batch_ids.union(existing_ids)
        .groupBy(table.id)
        .agg(
            expr("min(claim) AS _claimed_at"),
            expr("NOT every(offered) AS _stored"),
            expr("any(offered) AND count(*) > 1 AS _contested"),
        )
        .where("_contested")
    )
    duplicate_key_rule = Rule(
        "duplicate_key", f"_stored OR _claimed_at < {order_by}", codes.DUPLICATE_KEY
    )
    error_code = first_error_code_sql(
        [*table.rules, duplicate_key_rule, *build_foreign_key_rules(table)]
    )
    with_conflicts = lookup_join(
        flagged, materialize(conflicts), table.id, keys_from=batch
    )
    return with_conflicts.selectExpr(*batch.columns, f"{error_code} AS error_code")


def assign_ids(
    batch: DataFrame, existing: DataFrame, table: Table, order_by: SortOrder
) -> DataFrame:
    """Assign consecutive ids after the highest existing id, starting at `first_id` or above."""
    max_id = existing.selectExpr(
        f"greatest(max({table.id}), {table.first_id - 1})"
    ).first()[0]
    numbered = with_row_number(batch, order_by, "_number")
    return numbered.withColumn(table.id, col("_number") + max_id).drop("_number")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    table: Table,
    order_by: str,
    update_columns: Sequence[str],
) -> DataFrame:
    """Apply a batch in order: insert new keys, and set only `update_columns` for existing keys.

    `effect` is `inserted`, `updated` or `unchanged`, based on a null-safe binary comparison.
    """
    agg_exprs = [
        f"{'max_by' if name in update_columns else 'min_by'}({name}, {order_by}) AS {name}"
        for name in table.values
    ]
    net_changes = materialize(batch.groupBy(*table.key).agg(*map(expr, agg_exprs)))

    new_values = net_changes.select(*table.key, struct(*update_columns).alias("_new"))
    existing_rows = update(
        target.join(new_values, list(table.key), "left"),
        isnotnull("_new"),
        {name: col(f"_new.{name}") for name in update_columns},
    ).selectExpr(*table.columns, "if(was_changed, 'updated', 'unchanged') AS effect")
    new_rows = net_changes.join(target, list(table.key), "left_anti")
    return existing_rows.union(
        new_rows.selectExpr(*table.columns, "'inserted' AS effect")
    )


def update(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    touch: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Set columns where the condition is true, and add `was_matched` and `was_changed`.

    Assignments are evaluated only on matching rows, against the values before the update. The
    `touch` columns are set only on rows that changed.
    """
    dtypes = dict(df.dtypes)
    new_values = struct(
        *(value.cast(dtypes[name]).alias(name) for name, value in assignments.items())
    )
    is_changed = f"was_matched AND NOT (_assigned <=> struct({', '.join(assignments)}))"
    all_assignments = {
        **{name: col(f"_assigned.{name}") for name in assignments},
        **(touch or {}),
    }
    updated_columns = {
        name: when(col("was_changed"), value).otherwise(col(name))
        for name, value in all_assignments.items()
    }
    return (
        df.withColumn("was_matched", condition.eqNullSafe(True))
        .withColumn("_assigned", when(col("was_matched"), new_values))
        .withColumn("was_changed", expr(is_changed))
        .withColumns(updated_columns)
        .drop("_assigned")
    )


def apply_ordered_updates(
    target: DataFrame, updates: DataFrame, table: Table, order_by: str, touch: str
) -> DataFrame:
    """Apply keyed updates sequentially, and add `matched_count` and `changed_count`.

    `updates` contains the key, the `order_by` column and the columns to set. Its `touch` column is
    copied only from updates that change the row's values at that point in the sequence.
    """
    update_columns = [
        name for name in updates.columns if name not in (table.id, order_by, touch)
    ]
    events = updates.select(
        table.id, order_by, touch, struct(*update_columns).alias("new")
    )
    # Whether a key's first update is a change depends on the target row, so check after the join.
    is_later_change = "old IS NOT NULL AND NOT (new <=> old)"
    update_summary = (
        with_previous_value(events, table.id, [order_by], col("new"), "old")
        .groupBy(table.id)
        .agg(
            expr("count(*) AS _matched"),
            expr(f"min_by(struct(new, {touch} AS stamp), {order_by}) AS _first"),
            expr(f"max_by(new, {order_by}) AS _last"),
            expr(f"count_if({is_later_change}) AS _later_changes"),
            expr(
                f"max_by({touch}, {order_by}) FILTER (WHERE {is_later_change}) AS _later_stamp"
            ),
        )
    )
    first_is_change = f"_matched IS NOT NULL AND NOT (_first.new <=> struct({', '.join(update_columns)}))"
    output_exprs = {
        **{
            name: f"if(_matched IS NULL, {name}, _last.{name})"
            for name in update_columns
        },
        touch: f"coalesce(_later_stamp, if({first_is_change}, _first.stamp, {touch}))",
    }
    return target.join(materialize(update_summary), table.id, "left").selectExpr(
        *(f"{output_exprs.get(name, name)} AS {name}" for name in table.columns),
        "coalesce(_matched, 0) AS matched_count",
        f"coalesce(_later_changes, 0) + int({first_is_change}) AS changed_count",
    )


def delete(df: DataFrame, condition: Column | None) -> DataFrame:
    """Delete rows where the condition is true (not null). Passing None deletes all rows."""
    return df.limit(0) if condition is None else df.where(~condition.eqNullSafe(True))


def with_not_in(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Add `listed` (whether `column` is in `values`) and `not_in` (SQL's three-valued NOT IN).

    Spark plans NOT IN as a broadcast of all values, so this uses a regular join on distinct values.
    """
    distinct_values = materialize(values.toDF("_value").distinct())
    # Null when `values` is empty, in which case NOT IN is true even for a null operand.
    any_null = distinct_values.selectExpr("any(_value IS NULL)").scalar()
    not_in = f"""CASE
        WHEN _any_null IS NULL THEN true
        WHEN listed THEN false
        WHEN {column} IS NOT NULL AND NOT _any_null THEN true
        END"""
    return (
        with_membership_flag(df, column, distinct_values, "listed")
        .withColumn("_any_null", any_null)
        .selectExpr(*df.columns, "listed", f"{not_in} AS not_in")
    )


def alter_column(df: DataFrame, field: Field, rules: Sequence[Rule] = ()) -> DataFrame:
    """Convert a column to a new definition, which is persisted through its column metadata.

    Adds `old_value`, `verdict` and `error_code`. A value is marked `does_not_fit` and set to null
    if it violates NOT NULL, is too long, or changes in a round-trip cast through the new type.
    Other values are marked `breaks_check` if they now violate a rule, and `ok` otherwise.
    """
    if char_type_match := re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.type, re.IGNORECASE
    ):
        field = replace(field, type="string", max_length=int(char_type_match[1]))
    column = field.name
    converted = f"try_cast({field.name} AS {field.type})"
    is_lossy = f"NOT (try_cast({converted} AS {dict(df.dtypes)[column]}) <=> {column})"
    cast_rules = [
        within_lengths("too_long", [field]),
        Rule("changed", is_lossy, codes.OUT_OF_RANGE),
    ]
    cast_error = first_error_code_sql(
        [not_null("null", column), *cast_rules] if field.required else cast_rules
    )

    check_error = first_error_code_sql(rules)
    verdict = f"""CASE
        WHEN error_code IS NOT NULL THEN 'does_not_fit'
        WHEN {check_error} IS NOT NULL THEN 'breaks_check'
        ELSE 'ok' END"""
    metadata = {
        name: getattr(field, name) for name in ("required", "max_length", "collation")
    }
    return (
        df.withColumns({"old_value": col(column), "error_code": expr(cast_error)})
        .withColumn(column, expr(f"if(error_code IS NULL, {converted}, NULL)"))
        .withMetadata(
            column, {key: value for key, value in metadata.items() if value is not None}
        )
        .withColumn("verdict", expr(verdict))
        .withColumn("error_code", expr(f"coalesce(error_code, {check_error})"))
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Merge full-row CDC records, each with a `seq` and a `deleted` flag, into a snapshot.

    The highest `seq` per key wins, so input order and duplicates don't matter. Columns that exist
    only in `changes`, such as `seq`, are null on unchanged rows.
    """
    latest = materialize(get_last_per_key(changes, table.key, "seq"))
    unchanged = snapshot.join(latest, list(table.key), "left_anti")
    upserts = latest.where("NOT deleted").drop("deleted")
    return unchanged.unionByName(upserts, allowMissingColumns=True)
