"""Referential actions: what deleting or renumbering a parent does to the rows that point at it."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from tablewarden.frames import Tables, concurrently, session_of, union_all
from tablewarden.operators.constraints import clear_flagged
from tablewarden.operators.joins import flag_listed, lookup
from tablewarden.schema.model import ForeignKey, OnDelete, Table, parents_first
from tablewarden.sources.scratch import materialize


@dataclass
class Deletion:
    """The outcome of a delete. Each mapping holds only what the delete can affect.

    Attributes:
        verdicts: by requested table, each distinct requested id with its `verdict` (`unknown`,
            `blocked` or `deleted`) and `blockers`, the number of rows that hold on to it.
        remaining: by table, its rows afterwards.
        removed: by table, the rows that went, on request or by cascade.
        cleared: by foreign key, the key of each row that lost its reference, and the `old_id`.
    """

    verdicts: dict[str, DataFrame]
    remaining: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)
    cleared: dict[str, DataFrame] = field(default_factory=dict)


def delete_related(
    schema: Sequence[Table], tables: Tables, requests: Tables
) -> Deletion:
    """Delete the requested ids, by table name, and carry out each foreign key's action.

    Every id is judged on its own and on the tables as given. It is blocked if a restricting row
    points at it, or at anything that would cascade from it. Null and unknown ids do nothing.
    """
    by_name = {table.name: table for table in schema}

    def judge(name: str) -> tuple[str, DataFrame]:
        return name, _judge(schema, tables, by_name[name], requests[name])

    result = Deletion(dict(concurrently(session_of(requests), judge, requests)))
    gone_ids = {
        name: verdicts.where("verdict = 'deleted'").select(by_name[name].id)
        for name, verdicts in result.verdicts.items()
    }
    for table in parents_first(schema):
        _carry_out(table, tables[table.name], gone_ids, result)
        if _acting_links(table, gone_ids, OnDelete.CASCADE) and _links_to(
            schema, table
        ):
            gone_ids[table.name] = materialize(
                result.removed[table.name].select(table.id)
            )
    return result


def remap(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each `old_id` of a mapping by its `new_id`, and flag those rows as `remapped`.

    Applied to a key and to each column that points at it, this is a cascading update. Further
    columns of the mapping are passed on.
    """
    joined = lookup(rows, mapping, column, to="old_id")
    changes = {
        column: expr(f"coalesce(new_id, {column})"),
        "remapped": isnotnull("old_id"),
    }
    return joined.withColumns(changes).drop("new_id")


def _carry_out(
    table: Table, stored: DataFrame, gone_ids: Tables, result: Deletion
) -> None:
    """Record what the deleted ids, of the table itself and of its parents, do to its rows."""
    rows, causes = stored, []
    if table.name in gone_ids:
        rows = flag_listed(rows, table.id, gone_ids[table.name], "_requested")
        causes.append("_requested")
    for link in _acting_links(table, gone_ids, OnDelete.CASCADE):
        rows = flag_listed(
            rows, link.column, gone_ids[link.parent.name], link.name, stored
        )
        causes.append(link.name)
    if causes:
        result.removed[table.name] = rows.where(" OR ".join(causes)).select(
            *table.columns
        )
        rows = rows.where(f"NOT ({' OR '.join(causes)})")

    clearing = _acting_links(table, gone_ids, OnDelete.SET_NULL)
    for link in clearing:
        rows = flag_listed(
            rows, link.column, gone_ids[link.parent.name], link.name, stored
        )
        lost = rows.where(link.name)
        result.cleared[link.name] = lost.selectExpr(
            *table.key, f"{link.column} AS old_id"
        )
    if causes or clearing:
        result.remaining[table.name] = clear_flagged(rows, clearing).select(
            *table.columns
        )


def _acting_links(table: Table, gone_ids: Tables, action: OnDelete) -> list[ForeignKey]:
    return [link for link in table.links_into(gone_ids) if link.on_delete is action]


def _judge(
    schema: Sequence[Table], tables: Tables, table: Table, ids: DataFrame
) -> DataFrame:
    wanted = ids.select(table.id).dropna().distinct()
    known = tables[table.name].selectExpr(table.id, "true AS known")
    judged = wanted.join(known, table.id, "left")
    if (holds := _holds(schema, tables, table)) is not None:
        judged = judged.join(holds, table.id, "left").fillna({"blockers": 0})
    else:
        judged = judged.selectExpr("*", "0L AS blockers")
    verdict = "if(known, if(blockers > 0, 'blocked', 'deleted'), 'unknown')"
    return materialize(judged.selectExpr(table.id, "blockers", f"{verdict} AS verdict"))


def _holds(schema: Sequence[Table], tables: Tables, parent: Table) -> DataFrame | None:
    """Per id of the parent, its number of `blockers`. None if no foreign key can restrict it."""
    holds = []
    for child, link in _links_to(schema, parent):
        rows = tables[child.name]
        if link.on_delete is OnDelete.RESTRICT:
            holds.append(
                rows.selectExpr(f"{link.column} AS {parent.id}", "1L AS blockers")
            )
        elif link.on_delete is OnDelete.CASCADE:
            if (below := _holds(schema, tables, child)) is not None:
                held = rows.join(below, child.id)
                holds.append(
                    held.selectExpr(f"{link.column} AS {parent.id}", "blockers")
                )
    if not holds:
        return None
    return union_all(holds).groupBy(parent.id).agg(F.sum("blockers").alias("blockers"))


def _links_to(schema: Iterable[Table], parent: Table) -> list[tuple[Table, ForeignKey]]:
    return [
        (child, link)
        for child in schema
        for link in child.foreign_keys
        if link.parent == parent
    ]
