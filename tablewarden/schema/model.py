"""Classes for declaring table schemas and constraints.

Parquet does not enforce keys, defaults or check constraints. They are declared with these classes,
and the operators use the definitions to load, validate and modify a table.
"""

from __future__ import annotations

from collections.abc import Container, Iterable
from dataclasses import dataclass, replace
from enum import Enum
from graphlib import TopologicalSorter

from tablewarden.schema import codes


@dataclass(frozen=True)
class Field:
    """A column definition. `type` and `default` are Spark SQL.

    `secret` excludes the column from quarantine output. `collation` controls string comparison:
    unicode, general, phonebook, case_sensitive or binary.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str = "NULL"
    secret: bool = False
    collation: str = "unicode"


@dataclass(frozen=True)
class Rule:
    """A check constraint. Rejects rows where the SQL predicate `broken_when` is true (not null)."""

    name: str
    broken_when: str
    code: int = codes.CHECK_FAILED


class OnDelete(Enum):
    """The referential action applied to child rows when their parent row is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `column` to `parent`. Audits ignore the sentinel value `nobody`."""

    name: str
    column: str
    parent: Table
    on_delete: OnDelete = OnDelete.RESTRICT
    nobody: int | None = None

    @property
    def clearable(self) -> bool:
        """Whether the reference is optional and can be set to null when the parent is missing."""
        return self.on_delete is OnDelete.SET_NULL


@dataclass(frozen=True)
class Table:
    """A table definition: columns, keys and constraints.

    `first_id` is the auto-increment start value. If `key_holds` is false, the primary key is not
    enforced and stored rows may have null or duplicate keys. `unique` keys allow nulls.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: tuple[Rule, ...] = ()
    first_id: int = 1
    key_holds: bool = True
    unique: tuple[tuple[str, ...], ...] = ()

    def __post_init__(self) -> None:
        key_columns = {*self.key, *(fk.column for fk in self.foreign_keys)}
        if unknown_columns := key_columns.union(*self.unique) - set(self.columns):
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """Non-key column names in schema order."""
        return [name for name in self.columns if name not in self.key]

    @property
    def id(self) -> str:
        """The primary key column name. Requires a single-column key."""
        if len(self.key) != 1:
            raise ValueError(f"{self.name} has no single-column key")
        return self.key[0]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def only(self, columns: Iterable[str]) -> Table:
        """Project the schema onto the given columns, in that order, dropping keys and rules."""
        fields_by_name = {field.name: field for field in self.fields}
        return Table(self.name, tuple(fields_by_name[name] for name in columns), key=())

    def extended(self, name: str, **column_types: str) -> Table:
        """Return a renamed copy of this table definition with extra columns appended."""
        extra_fields = tuple(
            Field(column, column_type) for column, column_type in column_types.items()
        )
        return replace(self, name=name, fields=self.fields + extra_fields)

    def links_into(self, table_names: Container[str]) -> list[ForeignKey]:
        """Return the foreign keys that reference any of the given tables."""
        return [fk for fk in self.foreign_keys if fk.parent.name in table_names]

    def describe_keys(self) -> list[str]:
        """Return the primary, unique and foreign keys as SQL clauses."""
        unique_clauses = (f"UNIQUE ({', '.join(columns)})" for columns in self.unique)
        return [f"PRIMARY KEY ({', '.join(self.key)})", *unique_clauses] + [
            f"FOREIGN KEY ({fk.column}) REFERENCES {fk.parent.name} ({fk.parent.id})"
            f" ON DELETE {fk.on_delete.value.upper()}"
            for fk in self.foreign_keys
        ]

    def describe_rules(self) -> list[str]:
        """Return the rules as SQL CHECK constraints."""
        return [
            f"CONSTRAINT {rule.name} CHECK (NOT ({rule.broken_when}))"
            for rule in self.rules
        ]


def not_null(name: str, *columns: str) -> Rule:
    """Build a rule that requires all the given columns to be non-null."""
    return Rule(
        name, " OR ".join(f"{column} IS NULL" for column in columns), codes.NULL_VALUE
    )


def within_lengths(name: str, fields: Iterable[Field]) -> Rule:
    """Build a rule that rejects strings with more characters than their field's `max_length`."""
    predicates = [
        f"length({f.name}) > {f.max_length}" for f in fields if f.max_length is not None
    ]
    return Rule(name, " OR ".join(predicates) or "false", codes.TOO_LONG)


def topological_sort(tables: Iterable[Table]) -> list[Table]:
    """Sort tables by foreign key dependency, parents before children."""
    tables_by_name = {table.name: table for table in tables}
    dependencies = {
        name: [fk.parent.name for fk in table.links_into(tables_by_name)]
        for name, table in tables_by_name.items()
    }
    return [
        tables_by_name[name] for name in TopologicalSorter(dependencies).static_order()
    ]
