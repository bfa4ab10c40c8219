"""Resumable pipeline from source files to the revenue report. Restarts skip completed stages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tablewarden.frames import Tables
from tablewarden.plans.loading.batch import parse_batches, rejected_lines
from tablewarden.plans.quality.findings import orphan_findings, rule_findings
from tablewarden.plans.quality.repair import repair_table
from tablewarden.plans.reports.revenue import booking_revenue
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, COUNTRIES, GUESTS
from tablewarden.schema.logs import IMPORT_LINES
from tablewarden.sources.backup import build_table_metadata
from tablewarden.sources.layout import compute_fingerprint
from tablewarden.sources.store import TableStore, get_output_store

log = logging.getLogger(__name__)

_TABLES = (COUNTRIES, GUESTS, BOOKINGS, BOOKING_LINES)


def booking_files_to_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute revenue per booking from source files: write metadata, load, repair, check, report.

    Each stage ends by writing a marker with the input fingerprint to its last table. A restart
    skips stages already completed for the same input, and changed input reruns all stages.
    """
    db = TableStore(spark, data_dir)
    out = get_output_store(spark, out_dir)
    marker = f"_FROM-{compute_fingerprint(db.locate(IMPORT_LINES.name))}"
    stages = {
        "table_declarations": lambda: {
            "table_declarations": build_table_metadata(spark, _TABLES)
        },
        "installation_rejects": lambda: _run_load_stage(db),
        BOOKINGS.name: lambda: _run_repair_stage(out),
        "findings": lambda: _run_check_stage(out),
        "booking_revenue": lambda: {
            "booking_revenue": booking_revenue(spark, out.root.path)
        },
    }
    up_to_date = True
    for last_table, run_stage in stages.items():
        folder = out.find(last_table) if up_to_date else None
        up_to_date = folder is not None and (folder / marker).exists()
        if up_to_date:
            log.info("Keeping %s from an earlier run", last_table)
            continue
        out.write_all(run_stage())
        out.locate(last_table).mark(marker)
    return out.read("booking_revenue").orderBy(desc("net"), "booking_id")


def _run_load_stage(db: TableStore) -> Tables:
    batches = parse_batches(db, _TABLES)
    tables = {batch.table.name: batch.first_rows() for batch in batches}
    return {**tables, "installation_rejects": rejected_lines(batches)}


def _run_repair_stage(out: TableStore) -> Tables:
    return {
        BOOKINGS.name: repair_table(BOOKINGS, out.read_all(_TABLES)).select(
            *BOOKINGS.columns
        )
    }


def _run_check_stage(out: TableStore) -> Tables:
    tables = out.read_all(_TABLES)
    return {"findings": orphan_findings(tables).union(rule_findings(tables))}
