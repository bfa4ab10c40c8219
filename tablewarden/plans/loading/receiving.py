"""Incremental ingestion of delivered files into the `import_lines` table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    decode,
    lit,
    min_by,
    nullif,
    regexp_replace,
    replace,
    split_part,
    struct,
    try_validate_utf8,
    url_decode,
    url_encode,
    when,
)

from tablewarden.operators.changes import assign_ids
from tablewarden.operators.joins import lookup_join
from tablewarden.schema.logs import DELIVERED_FILES, IMPORT_LINES
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store
from tablewarden.sources.text_files import read_lines, write_files

_INCOMING_TABLE = "incoming_lines"


def receive_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoding: str = "UTF-8",
    undecoded_tables: Sequence[str] = ("legacy_guests",),
    escaped_names: bool = False,
) -> DataFrame:
    """Append one delivery's `<table>/<file>` files to `import_lines` and return that table.

    New IDs continue from the highest `raw_id`, ordered by table, file name and line number. Files
    already ingested under the same table and name are skipped. Lines of `undecoded_tables` and
    lines that aren't valid UTF-8 are stored as `line_bytes`.

    Appends are not atomic, so the new lines are first published to a staging table. Each run
    starts by appending any staged rows that an interrupted run left out.

    Spark ignores files whose names start with a dot or an underscore, and decompresses files based
    on their extension. To ingest such files, percent-encode all names and set `escaped_names`.
    """
    output_store = get_output_store(spark, out_dir)
    if output_store.find(_INCOMING_TABLE):
        output_store.append_new_keys(
            IMPORT_LINES.name, output_store.read(_INCOMING_TABLE), IMPORT_LINES.id
        )

    def get_path_segment(index: int) -> Column:
        name = _unescape_file_name(split_part("file_name", lit("/"), lit(index)))
        return _unescape_file_name(name) if escaped_names else name

    raw_bytes = col("line_text").cast("binary")
    text = (
        try_validate_utf8("line_text")
        if encoding == "UTF-8"
        else decode(raw_bytes, encoding)
    )
    text = when(~col("target_table").isin(*undecoded_tables), text)
    lines = (
        read_lines(spark, data_dir)
        .withColumns(
            {"target_table": get_path_segment(-2), "file_name": get_path_segment(-1)}
        )
        .withColumns({"line_text": text, "line_bytes": when(text.isNull(), raw_bytes)})
    )

    existing_lines = output_store.read_or_empty(IMPORT_LINES)
    file_key = ["target_table", "file_name"]
    source_files, ingested_files = (
        df.where("line_no = 1").select(*file_key) for df in (lines, existing_lines)
    )
    new_lines = lookup_join(
        lines,
        materialize(source_files.join(ingested_files, file_key, "left_anti")),
        file_key,
        "left_semi",
    )
    lines_with_ids = assign_ids(
        new_lines, existing_lines, IMPORT_LINES, [*file_key, "line_no"]
    )
    staged_lines = output_store.write(
        _INCOMING_TABLE, lines_with_ids.select(*IMPORT_LINES.columns)
    )
    output_store.append(IMPORT_LINES.name, staged_lines)
    output_store.write(_INCOMING_TABLE, staged_lines.limit(0))
    output_store.retire_own_versions(_INCOMING_TABLE, keep=1)
    return output_store.read(IMPORT_LINES)


def receive_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `delivered_files` to `inbox/<delivery>/<table>` and ingest the deliveries in order.

    File names must be unique within a directory, so files with the same delivery, table and name
    are deduplicated, preferring the first non-empty one.
    """
    files = TableStore(spark, data_dir).read(DELIVERED_FILES)
    output_store = get_output_store(spark, out_dir)
    files = files.withColumn("content", coalesce("content", lit(b"")))
    is_empty = col("content").isin(b"", "\N{BYTE ORDER MARK}".encode())
    first_file_id = min_by("file_id", struct(is_empty, "file_id")).alias("file_id")
    unique_files = materialize(
        files.groupBy("delivery_no", "target_table", "file_name").agg(first_file_id)
    )

    path = concat_ws(
        "/",
        "delivery_no",
        _escape_file_name("target_table"),
        _escape_file_name("file_name"),
    )
    with output_store.draft() as draft:
        inbox = draft.folder("inbox")
        write_files(
            files.join(unique_files, "file_id", "left_semi").withColumn("path", path),
            inbox,
        )

    # Only one row per delivery is collected to the driver.
    for (delivery_no,) in sorted(
        unique_files.select("delivery_no").distinct().collect()
    ):
        receive_delivery(
            spark,
            (inbox / str(delivery_no)).path,
            output_store.root.path,
            escaped_names=True,
        )
    return output_store.read_or_empty(IMPORT_LINES)


def _escape_file_name(column: str) -> Column:
    """Percent-encode a name so that any file system accepts it and Spark treats it literally."""
    escaped = replace(url_encode(column), lit("+"), lit("%20"))
    for pattern, replacement in (
        (r"\*", "%2A"),
        ("^_", "%5F"),
        (r"^\.|\.(?!csv$)", "%2E"),
    ):
        escaped = regexp_replace(escaped, pattern, replacement)
    return coalesce(nullif(escaped, lit("")), lit("%"))


def _unescape_file_name(name: Column) -> Column:
    """Decode a percent-encoded name. A single percent sign represents the empty string."""
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name == "%", "").otherwise(decoded)
