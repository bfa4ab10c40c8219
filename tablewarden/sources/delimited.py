"""Strict delimited text: one record per line, with fields mapped to a table schema by position.

Spark's CSV reader accepts input that a bulk load must reject, such as stray quotes, `+5`, `1e3` or
a third decimal place, and it can't report which field was invalid. Lines are therefore split and
cast with column expressions instead.

A field is either unquoted or fully enclosed in double quotes, with embedded quotes doubled. An
unquoted empty field and the null token parse as null, `""` is an empty string, and whitespace is
not trimmed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablewarden.schema.model import Field, Table

NULL_TOKEN = r"\N"

# Patterns a value must match before casting. The cast then validates ranges and calendar dates.
_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "tinyint": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


@dataclass(frozen=True)
class Dialect:
    """Delimiter settings. `line_end` applies only to writes; reads accept both LF and CRLF."""

    separator: str = ";"
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if self.separator not in (";", ",", "|", "\t"):
            raise ValueError(f"Unsupported separator {self.separator!r}")
        if self.line_end not in ("\n", "\r\n"):
            raise ValueError(f"Unsupported line end {self.line_end!r}")


SEMICOLON = Dialect()
COMMA_CRLF = Dialect(",", "\r\n")


def parse_lines(
    lines_df: DataFrame, table: Table, dialect: Dialect = SEMICOLON
) -> DataFrame:
    """Parse `line_text` into the table's typed columns and validate each line.

    `reason` is null for a well-formed line. Otherwise it is the first matching error among
    `unreadable`, `field_count`, `bad_value` and `null_value`. For the last two, `column_name` is
    the first invalid column.

    Materialize the result before filtering it: predicate pushdown would parse each line again.
    """
    input_columns = lines_df.columns
    raw_value_exprs = [
        f"get(_texts, {i}) AS _{name}" for i, name in enumerate(table.columns)
    ]
    return (
        _split_fields(lines_df, dialect.separator, len(table.fields))
        .selectExpr("*", *raw_value_exprs)
        .selectExpr(
            "*", *(f"{_cast_expr(field)} AS {field.name}" for field in table.fields)
        )
        .selectExpr(
            *input_columns,
            *table.columns,
            f"coalesce(_fault, {_value_error_expr(table)}) AS _fault",
        )
        .selectExpr("*", "get(_fault, 0) AS reason", "get(_fault, 1) AS column_name")
        .drop("_fault")
    )


def format_header(table: Table, dialect: Dialect = SEMICOLON) -> str:
    """Return the header line of quoted column names, without a line terminator."""
    return dialect.separator.join(f'"{name}"' for name in table.columns)


def format_record(table: Table, dialect: Dialect = SEMICOLON) -> Column:
    """Serialize a row as delimited text, with values quoted and nulls as an unquoted null token."""

    def quote_field(field: Field) -> str:
        string_expr = f"string({field.name})"
        if field.type == "timestamp_ntz":
            string_expr = f"substring_index({string_expr}, '.', 1)"
        return f"""coalesce('"' || replace({string_expr}, '"', '""') || '"', r'{NULL_TOKEN}')"""

    return expr(
        f"concat_ws('{dialect.separator}', {', '.join(map(quote_field, table.fields))})"
    )


def _split_fields(lines_df: DataFrame, separator: str, num_fields: int) -> DataFrame:
    """Add the unquoted fields as `_texts`; set `_fault` on bad syntax or a wrong field count."""
    body_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    # Each match is anchored to the end of the previous one, so the fields reconstruct the line only
    # if all of it parses. Possessive quantifiers prevent a stack overflow on long fields.
    field_pattern = rf'\G("(?:[^"\r\n]++|"")*+"|[^"{separator}\r\n]*+)[{separator}]'
    error_expr = f"""CASE
        WHEN _body IS NULL OR array_join(_fields, '{separator}') != _body THEN array('unreadable')
        WHEN size(_fields) != {num_fields} THEN array('field_count') END"""
    unquote_expr = f"""CASE
        WHEN raw IN ('', r'{NULL_TOKEN}', r'"{NULL_TOKEN}"') THEN NULL
        WHEN startswith(raw, '"') THEN replace(substr(raw, 2, length(raw) - 2), '""', '"')
        ELSE raw END"""
    return (
        lines_df.selectExpr("*", f"{body_expr} AS _body")
        .selectExpr(
            "*",
            f"regexp_extract_all(_body || '{separator}', r'{field_pattern}') AS _fields",
        )
        .selectExpr(
            "*",
            f"{error_expr} AS _fault",
            f"transform(_fields, raw -> {unquote_expr}) AS _texts",
        )
    )


def _cast_expr(field: Field) -> str:
    raw_col = f"_{field.name}"
    if field.type == "string":
        return raw_col
    return rf"if({raw_col} RLIKE r'^{_get_type_pattern(field)}\z', try_cast({raw_col} AS {field.type}), NULL)"


def _get_type_pattern(field: Field) -> str:
    if field.type.startswith("decimal("):
        scale = int(field.type.rstrip(")").partition(",")[2] or 0)
        return (
            rf"{_INTEGER_PATTERN}(\.[0-9]{{1,{scale}}})?" if scale else _INTEGER_PATTERN
        )
    if field.type not in _TYPE_PATTERNS:
        raise ValueError(f"Delimited text can't hold {field.name} of type {field.type}")
    return _TYPE_PATTERNS[field.type]


def _value_error_expr(table: Table) -> str:
    cast_checks = [
        f"WHEN _{field.name} IS NOT NULL AND {field.name} IS NULL"
        f" THEN array('bad_value', '{field.name}')"
        for field in table.fields
        if field.type != "string"
    ]
    null_checks = [
        f"WHEN {field.name} IS NULL THEN array('null_value', '{field.name}')"
        for field in table.fields
        if field.required
    ]
    when_clauses = " ".join(cast_checks + null_checks)
    return f"CASE {when_clauses} END" if when_clauses else "NULL"
