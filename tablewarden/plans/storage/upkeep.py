"""Table storage maintenance: size reporting, clustering, compaction and format conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tablewarden.errors import VerificationError
from tablewarden.frames import create_local_dataframe, row_counts, union_all
from tablewarden.functions.dates import month_label, month_start
from tablewarden.functions.money import MONEY_TYPE
from tablewarden.operators.changes import delete
from tablewarden.operators.ordering import top
from tablewarden.operators.reconcile import find_mismatched_tables
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, HOSTEL_TABLES
from tablewarden.schema.model import Table
from tablewarden.schema.registry import ADDRESSES, PERSONS, REGISTRY_TABLES
from tablewarden.sources.formats import read_as_format, write_as_format
from tablewarden.sources.layout import (
    TARGET_FILE_BYTES,
    filter_by_join_keys,
    cluster_by_range,
    repartition_for_compaction,
    list_data_files,
    with_file_row,
)
from tablewarden.sources.store import TableStore, get_output_store


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each hostel and registry table."""
    return row_counts(
        TableStore(spark, data_dir).read_all([*HOSTEL_TABLES, *REGISTRY_TABLES])
    )


def table_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and on-disk size in kilobytes of each hostel table, largest first."""
    store = TableStore(spark, data_dir)
    size_expr = "cast(coalesce(sum(length), 0) / 1024.0 AS decimal(18,2)) AS size_kb"
    sizes_df = union_all(
        list_data_files(store.locate(table.name)).selectExpr(
            f"'{table.name}' AS table_name", size_expr
        )
        for table in HOSTEL_TABLES
    )
    report_df = row_counts(store.read_all(HOSTEL_TABLES)).join(sizes_df, "table_name")
    ranked_df = top(report_df, [desc("size_kb"), "table_name"], len(HOSTEL_TABLES))
    return ranked_df.select(*report_df.columns, "pos")


def person_address_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    person_id: int = 2569,
) -> DataFrame:
    """Write persons and addresses clustered by ID, then look up one person in the output."""
    input_store = TableStore(spark, data_dir)
    output_store = get_output_store(spark, out_dir)

    def cluster_by_id(table: Table) -> DataFrame:
        return cluster_by_range(
            with_file_row(input_store.read(table)), table.id, "file_row"
        ).drop("file_row")

    output_store.write_all(
        {table.name: cluster_by_id(table) for table in REGISTRY_TABLES}
    )
    return person_with_address(spark, output_store.root.path, person_id=person_id)


def person_with_address(
    spark: SparkSession, data_dir: str, *, person_id: int = 2569
) -> DataFrame:
    """Join one person to their address. Both scans filter on a literal ID for data skipping."""
    store = TableStore(spark, data_dir)
    person_df = store.read(PERSONS).where(col(PERSONS.id) == person_id)
    addresses_df = filter_by_join_keys(store.read(ADDRESSES), person_df, ADDRESSES.id)
    return person_df.join(addresses_df, ADDRESSES.id).select(
        *PERSONS.columns, *ADDRESSES.values
    )


def bookings_arrival_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write bookings partitioned by arrival month and sorted by guest; return monthly stats."""
    bookings_df = TableStore(spark, data_dir).read(BOOKINGS)
    with_month_df = bookings_df.withColumn(
        "arrival_month", month_label(month_start("arrival"))
    )
    clustered_df = cluster_by_range(
        with_month_df, "arrival_month", "guest_id", "booking_id"
    )
    written_df = get_output_store(spark, out_dir).write(
        BOOKINGS.name, clustered_df, ["arrival_month"]
    )
    return written_df.groupBy("arrival_month").agg(
        expr("count(*) AS booking_count"),
        expr("count(DISTINCT guest_id) AS guest_count"),
        expr("min(arrival) AS first_arrival"),
        expr("max(arrival) AS last_arrival"),
    )


def purge_and_compact_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    where: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Delete bookings matching a SQL predicate and compact the rest into evenly sized files.

    Without a predicate, the table is truncated and keeps its schema. `purge_report` records the
    number of deleted rows and the file counts before and after.
    """
    store = TableStore(spark, data_dir)
    bookings_df = store.read(BOOKINGS)
    remaining_df = delete(bookings_df, None if where is None else expr(where))
    counts = dict(row_counts({"before": bookings_df, "after": remaining_df}).collect())
    input_files_df = list_data_files(store.locate(BOOKINGS.name))
    files_before, bytes_before = input_files_df.selectExpr(
        "count(*)", "sum(length)"
    ).first()
    estimated_bytes = (bytes_before or 0) * counts["after"] // max(counts["before"], 1)

    with get_output_store(spark, out_dir).draft() as draft:
        compacted_df = repartition_for_compaction(
            remaining_df, BOOKINGS.id, estimated_bytes, file_bytes
        )
        written_df = draft.write(BOOKINGS.name, compacted_df)
        files_after = list_data_files(draft.folder(BOOKINGS.name)).count()
        metrics = [(counts["before"] - counts["after"], files_before, files_after)]
        schema = "rows_deleted bigint, files_before bigint, files_after bigint"
        draft.write("purge_report", create_local_dataframe(spark, metrics, schema))
    return written_df


def storage_format_convert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    formats: Sequence[str] = ("orc", "csv", "parquet"),
) -> DataFrame:
    """Round-trip booking lines through each format in sequence and return stats for each copy.

    The copies, `booking_lines_<format>`, are published only if the checksum of the last one
    matches the original.
    """
    original_df = current_df = TableStore(spark, data_dir).read(BOOKING_LINES)
    dfs_by_format = {}
    with get_output_store(spark, out_dir).draft() as draft:
        for format_name in formats:
            path = draft.folder(f"{BOOKING_LINES.name}_{format_name}").path
            write_as_format(current_df, BOOKING_LINES, path, format_name)
            dfs_by_format[format_name] = current_df = read_as_format(
                spark, BOOKING_LINES, path, format_name
            )
        if find_mismatched_tables(
            {BOOKING_LINES.name: original_df}, {BOOKING_LINES.name: current_df}
        ):
            raise VerificationError(
                f"Values changed on the way through {', '.join(formats)}"
            )
    return union_all(
        df.selectExpr(
            f"'{format_name}' AS format_name",
            "count(*) AS row_count",
            "count_if(booking_id IS NULL) AS null_booking_ids",
            "count_if(service_text = '') AS empty_texts",
            "coalesce(sum(octet_length(service_text)), 0) AS text_bytes",
            f"cast(coalesce(sum(price), 0) AS {MONEY_TYPE}) AS price_sum",
            "min(created_at) AS first_created",
            "max(created_at) AS last_created",
        )
        for format_name, df in dfs_by_format.items()
    )
