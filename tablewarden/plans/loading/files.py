"""Jobs that read or write folders of text files.

Load jobs read a table's files from `<files_dir>/<table>`. Without `files_dir`, they first extract
the files from `import_lines` into the output. Either way, rejects reference the original source
file and line number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import decode, expr

from tablewarden.errors import VerificationError
from tablewarden.frames import run_concurrently, row_counts, union_all
from tablewarden.operators.changes import with_defaults
from tablewarden.operators.joins import lookup_join
from tablewarden.plans.loading.batch import ParsedBatch, get_dialect, get_table_lines
from tablewarden.schema.hostel import BOOKING_LINES, GUESTS
from tablewarden.schema.logs import IMPORT_LINES
from tablewarden.schema.model import Rule, Table, within_lengths
from tablewarden.schema.registry import REGISTRY_TABLES
from tablewarden.sources.delimited import SEMICOLON, format_record, format_header
from tablewarden.sources.folder import Folder
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store
from tablewarden.sources.text_files import count_records, write_lines

PREVIEW_ROWS = 5


def line_files_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None,
    columns: Sequence[str] = tuple(BOOKING_LINES.columns),
    keep_existing: bool = False,
) -> DataFrame:
    """Load the booking line files into `booking_lines` without enforcing keys or constraints.

    Fields map to `columns` by position, and omitted columns take their default. Malformed lines
    are written to `line_load_rejects`. An existing table is overwritten unless `keep_existing`.
    """
    db = TableStore(spark, data_dir)
    out = get_output_store(spark, out_dir)
    if not (keep_existing and out.find(BOOKING_LINES.name)):
        rows, rejects = _load_table_files(
            db, out, BOOKING_LINES.only(columns), files_dir
        )
        lines = with_defaults(rows, BOOKING_LINES)
        out.write_all({BOOKING_LINES.name: lines, "line_load_rejects": rejects})
    return out.read(BOOKING_LINES)


def registry_files_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Bulk-load the person and address files without enforcing keys, and return their union.

    Also writes `registry_rejects`, and `load_report` with each table's row count and a preview.
    """
    db = TableStore(spark, data_dir)
    out = get_output_store(spark, out_dir)
    results = run_concurrently(
        spark,
        lambda table: _load_table_files(db, out, table, files_dir),
        REGISTRY_TABLES,
    )
    tables = {
        table.name: rows
        for table, (rows, _) in zip(REGISTRY_TABLES, results, strict=True)
    }
    written = out.write_all(
        {**tables, "registry_rejects": union_all(rejects for _, rejects in results)}
    )

    tagged = [
        written[name].selectExpr(f"'{name}' AS table_name", "*") for name in tables
    ]
    previews = (
        union_all(df.limit(PREVIEW_ROWS) for df in tagged)
        .groupBy("table_name")
        .agg(expr("collect_list(to_json(struct(*))) AS preview"))
    )
    counts = row_counts({name: written[name] for name in tables})
    out.write("load_report", counts.join(previews, "table_name", "left"))
    return union_all(tagged)


def legacy_guests_transcode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Transcode the legacy guest files to UTF-8 and write them to `legacy_guests`."""
    lines = get_table_lines(
        TableStore(spark, data_dir).read(IMPORT_LINES), "legacy_guests"
    )
    decoded = lines.withColumn("line_text", decode("line_bytes", encoding))
    batch = ParsedBatch.from_lines(decoded, GUESTS)
    guests = batch.rows.select(*GUESTS.columns)
    tables = {"legacy_guests": guests, "legacy_guest_rejects": batch.malformed}
    return get_output_store(spark, out_dir).write_all(tables)["legacy_guests"]


def guests_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all guests to `guests_csv` in the import's CSV dialect, and return the records.

    The export is published only if reading it back as CSV yields one record per guest.
    """
    guests = TableStore(spark, data_dir).read(GUESTS)
    records = guests.select("guest_id", format_record(GUESTS).alias("line_text"))
    with get_output_store(spark, out_dir).draft() as staging:
        path = staging.folder("guests_csv").path
        write_lines(records, path, GUESTS)
        if (actual := count_records(spark, path, GUESTS, SEMICOLON)) != (
            expected := guests.count()
        ):
            raise VerificationError(
                f"The export holds {actual} records for {expected} guests"
            )
    return records


def _load_table_files(
    db: TableStore, out: TableStore, table: Table, files_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return a table's valid rows and the lines that are malformed or exceed a length limit."""
    length_rule = within_lengths("too_long", table.fields)
    if files_dir:
        batch = ParsedBatch.from_files(
            Folder(db.spark, files_dir) / table.name, table, [length_rule]
        )
        return batch.rows.select(*table.columns), batch.malformed

    # `body` is null for text that can't be written as a single line (null or embedded line breaks).
    body_sql = r"if(line_text RLIKE r'^[^\r\n]*+\r?\z', replace(line_text, '\r'), NULL) AS body"
    lines = get_table_lines(db.read(IMPORT_LINES), table.name).selectExpr("*", body_sql)
    with out.draft() as staging:
        path = staging.folder(f"{table.name}_files").path
        write_lines(
            lines.selectExpr("body AS line_text").dropna(),
            path,
            table,
            get_dialect(table),
        )

    # Parse errors depend only on the line text, so join on it to recover the source file and line.
    header_rule = Rule(
        "header", f"line_text = '{format_header(table, get_dialect(table))}'"
    )
    raw_lines = db.spark.read.text(path, lineSep="\n").toDF("line_text")
    normalized_lines = raw_lines.selectExpr(r"replace(line_text, '\r') AS line_text")
    batch = ParsedBatch.from_lines(normalized_lines, table, [header_rule, length_rule])
    parse_errors = materialize(
        batch.malformed.withColumnRenamed("line_text", "body").distinct()
    )
    reason_sql = "if(body IS NULL, 'unreadable', reason) AS reason"
    rejects = lookup_join(lines, parse_errors, "body").selectExpr(
        "file_name", "line_no", "line_text", reason_sql, "column_name"
    )
    return batch.rows.select(*table.columns), rejects.where("reason IS NOT NULL")
