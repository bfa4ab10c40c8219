"""Validate rows against declared keys, foreign keys and rules.

Foreign keys are checked on distinct values rather than on rows, which shuffles one narrow row per
value however many rows share it. The orphan values are then materialized and joined back. As long
as there are few of them, this is a broadcast join and the wide table itself isn't shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct
from pyspark.sql.types import StructType

from tablewarden.errors import VerificationError
from tablewarden.frames import Tables, union_all
from tablewarden.operators.dedup import anti_join_grouped, get_collated_columns
from tablewarden.operators.joins import with_membership_flag, lookup_join
from tablewarden.schema import codes
from tablewarden.schema.model import ForeignKey, Rule, Table
from tablewarden.sources.scratch import materialize


def find_orphan_values(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], parents: Tables
) -> DataFrame:
    """Return the non-null foreign key values that have no parent, each with its `row_count`.

    The result has one column per foreign key, named after it, and each row populates one of them.
    """

    def find_orphans(link: ForeignKey) -> DataFrame:
        value_counts = df.dropna(subset=link.column).groupBy(link.column).count()
        value_counts = value_counts.toDF(link.name, "row_count")
        parent_ids = parents[link.parent.name].selectExpr(
            f"{link.parent.id} AS {link.name}"
        )
        if link.parent.key_holds:
            return value_counts.join(parent_ids, link.name, "left_anti")
        return anti_join_grouped(value_counts, parent_ids, link.name)

    return union_all(map(find_orphans, foreign_keys))


def flag_orphans(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], parents: Tables
) -> DataFrame:
    """Add a boolean column named after each foreign key, true where the parent is missing."""
    if not foreign_keys:
        return df
    orphans = materialize(find_orphan_values(df, foreign_keys, parents))
    flagged = df
    for link in foreign_keys:
        orphan_values = orphans.select(link.name).where(f"{link.name} IS NOT NULL")
        flagged = with_membership_flag(
            flagged, link.column, orphan_values, link.name, keys_from=df
        )
    return flagged


def is_orphan(link: ForeignKey) -> str:
    """Return the SQL predicate for flagged rows that audits report, exempting the sentinel value."""
    return (
        link.name
        if link.nobody is None
        else f"({link.name} AND {link.column} != {link.nobody})"
    )


def nullify_orphan_references(
    flagged: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Set flagged references to null, and count them per row as `cleared`."""
    cleared_count = " + ".join(f"int({link.name})" for link in foreign_keys) or "0"
    nullified = {
        link.column: expr(f"if({link.name}, NULL, {link.column})")
        for link in foreign_keys
    }
    return flagged.withColumns({**nullified, "cleared": expr(cleared_count)})


def with_violations(
    df: DataFrame, table: Table, parents: Tables, check_key: bool = False
) -> DataFrame:
    """Add `violations`, an array with the `rule_name` and `error_code` of each violated rule.

    With `check_key`, every row with a duplicate primary key also violates `repeated_id`, and every
    row with a duplicate unique key violates `repeated_<columns>`.
    """
    flagged = flag_orphans(df, table.foreign_keys, parents)
    rules = [*table.rules, *build_foreign_key_rules(table)]
    keys = {"repeated_id": table.key} | {
        f"repeated_{'_'.join(key)}": key for key in table.unique
    }
    for name, key in keys.items() if check_key else ():
        duplicates = materialize(
            _find_duplicate_key_variants(df, key).withColumn(name, lit(True))
        )
        flagged = lookup_join(flagged, duplicates, key, keys_from=df)
        rules.append(Rule(name, name, codes.DUPLICATE_KEY))
    rule_exprs = [
        f"if({rule.broken_when},"
        f" array(struct('{rule.name}' AS rule_name, {rule.code} AS error_code)), array())"
        for rule in rules
    ]
    empty_array = "cast(array() AS array<struct<rule_name: string, error_code: int>>)"
    violations = f"if({first_error_code_sql(rules)} IS NULL, {empty_array}, concat({', '.join([empty_array, *rule_exprs])}))"
    return flagged.selectExpr(*df.columns, f"{violations} AS violations")


def verify_constraints(tables: Tables, definitions: Sequence[Table]) -> None:
    """Raise `VerificationError` if any declared key, foreign key or rule is violated."""
    violations = union_all(
        list_violations(
            with_violations(tables[table.name], table, tables, check_key=True), table
        )
        for table in definitions
    )
    if (
        violated_rules := violations.selectExpr("table_name || '.' || rule_name")
        .distinct()
        .collect()
    ):
        raise VerificationError(
            f"The tables break {', '.join(sorted(name for name, in violated_rules))}"
        )


def list_violations(validated: DataFrame, table: Table) -> DataFrame:
    """Explode `violations` into rows of `table_name`, `record_id`, `rule_name` and `error_code`."""
    return validated.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.id} AS record_id",
        "inline(violations)",
    )


def build_foreign_key_rules(table: Table) -> list[Rule]:
    """Build one rule per foreign key, based on the flag columns that `flag_orphans` adds."""
    return [
        Rule(link.name, link.name, codes.UNKNOWN_PARENT) for link in table.foreign_keys
    ]


def first_error_code_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL expression for the error code of the first violated rule, or null if none."""
    when_clauses = " ".join(
        f"WHEN {rule.broken_when} THEN {rule.code}" for rule in rules
    )
    return f"CASE {when_clauses} END" if rules else "cast(NULL AS int)"


def find_key_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values that would violate a primary key on `key`: nulls and duplicates.

    `breaks_unique` is true if a unique index, which allows nulls, would also reject the value.
    Strings are compared under their collation and reported as the smallest equivalent variant.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    string_columns = [
        name for name, dtype in df.dtypes if name in key and dtype == "string"
    ]
    collated_keys = (
        column.alias(f"_{name}")
        for name, column in zip(key, get_collated_columns(df, key))
    )
    return (
        df.groupBy(*collated_keys)
        .agg(
            *(F.min(name).alias(name) for name in string_columns),
            count("*").alias("row_count"),
        )
        .selectExpr(
            *(name if name in string_columns else f"_{name} AS {name}" for name in key),
            "row_count",
        )
        .where(f"row_count > 1 OR {has_null}")
        .selectExpr(
            "*",
            f"if({has_null}, {codes.NULL_VALUE}, {codes.DUPLICATE_KEY}) AS error_code",
            f"NOT ({has_null}) AS breaks_unique",
        )
    )


def count_orphans(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], parents: Tables
) -> DataFrame:
    """Return `check_name` and the `violations` count for each foreign key, including zeros."""

    def orphan_count_sql(link: ForeignKey) -> str:
        predicate = "IS NOT NULL" if link.nobody is None else f"!= {link.nobody}"
        return f"sum(row_count) FILTER (WHERE {link.name} {predicate})"

    return tally(
        find_orphan_values(df, foreign_keys, parents),
        {link.name: orphan_count_sql(link) for link in foreign_keys},
    )


def count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `check_name` and the `violations` count for each rule in one scan, including zeros."""
    return tally(df, {rule.name: f"count_if({rule.broken_when})" for rule in rules})


def tally(df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Evaluate named SQL aggregates, returning one row of `check_name` and `violations` each."""
    check_structs = [
        f"struct('{name}' AS check_name, coalesce({agg_expr}, 0) AS violations)"
        for name, agg_expr in agg_exprs.items()
    ]
    return df.selectExpr(f"array({', '.join(check_structs)}) AS checks").selectExpr(
        "inline(checks)"
    )


def diff_schema(actual: StructType, table: Table) -> list[str]:
    """List the differences between a stored schema and the declared columns and types."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    declared_types = {field.name: field.type for field in table.fields}
    return [
        f"{name}: declared {declared_types.get(name, 'nowhere')}, stored {actual_types.get(name, 'nowhere')}"
        for name in {**declared_types, **actual_types}
        if declared_types.get(name) != actual_types.get(name)
    ]


def _find_duplicate_key_variants(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct raw key value that equals another row's key under collation."""
    conflicts = find_key_conflicts(df, key).where("breaks_unique").select(*key)
    if all(dtype != "string" for _, dtype in conflicts.dtypes):
        return conflicts
    collated_key = struct(*get_collated_columns(df, key)).alias("_compared")
    variants = df.select(*key).distinct().select("*", collated_key)
    return variants.join(conflicts.select(collated_key), "_compared").select(*key)
