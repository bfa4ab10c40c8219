"""Lossless conversion of tables between storage formats.

CSV output uses standard quoting: strings are enclosed in quotes, with embedded quotes doubled and
line breaks preserved. Null is written as an unquoted empty field, and an empty string as `""`.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat_ws

from tablewarden.schema.model import Table
from tablewarden.sources.delimited import SEMICOLON
from tablewarden.sources.text_files import write_lines

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

CSV_FILE_BYTES = 64 * 1024 * 1024

# Conservative size estimate for a numeric or timestamp field, including its separator.
_FIELD_BYTES = 20


def write_as_format(
    df: DataFrame,
    table: Table,
    path: str,
    format_name: str,
    csv_bytes: int = CSV_FILE_BYTES,
) -> None:
    """Write a DataFrame to a new folder as `parquet`, `orc` or `csv`.

    Multiline CSV files are not splittable, and a partition is many times larger as text than
    compressed, so CSV output is split into files of about `csv_bytes`.
    """
    if format_name != "csv":
        df.write.format(format_name).save(path)
        return
    quote_template = """'"' || replace({}, '"', '""') || '"'"""
    field_exprs = [
        (quote_template if f.type == "string" else "string({})").format(f.name)
        for f in table.fields
    ]
    record = concat_ws(
        SEMICOLON.separator, *(F.expr(f"coalesce({expr}, '')") for expr in field_exprs)
    )
    lines_per_file = max(1, int(csv_bytes / _estimate_record_bytes(df, table)))
    write_lines(
        df.select(record.alias("line_text")), path, table, file_lines=lines_per_file
    )


def read_as_format(
    spark: SparkSession, table: Table, path: str, format_name: str
) -> DataFrame:
    """Read `write_as_format` output using the declared schema, failing on malformed records."""
    reader = spark.read.schema(table.ddl)
    if format_name != "csv":
        return reader.format(format_name).load(path)
    # Spark reads both unquoted empty fields and strings equal to `nullValue` as null. A random
    # token never matches real data, so only unquoted empty fields become null.
    return reader.options(
        sep=SEMICOLON.separator,
        lineSep=SEMICOLON.line_end,
        escape='"',
        header=True,
        multiLine=True,
        nullValue=uuid4().hex,
        timestampNTZFormat=_TIMESTAMP_FORMAT,
    ).csv(path, mode="FAILFAST")


def _estimate_record_bytes(df: DataFrame, table: Table) -> float:
    """Estimate the largest per-partition mean CSV record size, scanning only string columns."""
    length_exprs = [
        f"coalesce(octet_length({f.name}), 0)"
        for f in table.fields
        if f.type == "string"
    ]
    sizes_df = df.selectExpr(
        "spark_partition_id() AS part", f"{' + '.join(['0L', *length_exprs])} AS size"
    )
    avg_sizes_df = sizes_df.groupBy("part").agg(avg("size").alias("size"))
    return _FIELD_BYTES * len(table.fields) + (
        avg_sizes_df.agg(F.max("size")).first()[0] or 0
    )
