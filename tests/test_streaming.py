"""Tests that streaming jobs match the batch result regardless of delivery order or failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablewarden.frames import create_local_dataframe
from tablewarden.plans.quality.repair import booking_tables_cleanup
from tablewarden.schema.hostel import BOOKING_LINES, COUNTRIES
from tablewarden.schema.logs import CHANGE_LOG, DESK_LOG, IMPORT_LINES
from tablewarden.sources.store import TableStore
from tablewarden.streaming import corrections, feed, jobs, sinks, sql
from tablewarden.streaming.feed import Feed, Pace
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.tables import NOON, make_change, make_booking_line, write_table


def inject_failure_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Make the next run fail after applying a micro-batch, so it is reprocessed on restart."""
    original_consume = jobs.consume

    def consume_with_failure(stream, apply_batch, *args):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        original_consume(stream, apply_then_fail, *args)

    patch.setattr(jobs, "consume", consume_with_failure)
    patch.setattr(corrections, "consume", consume_with_failure)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (jobs.stream_booking_validation, CHANGE_LOG),
        (jobs.stream_secret_audit, CHANGE_LOG),
        (jobs.stream_booking_replica, CHANGE_LOG),
        (jobs.stream_booking_files_load, IMPORT_LINES),
        (jobs.stream_monthly_revenue, BOOKING_LINES),
        (corrections.stream_line_corrections, DESK_LOG),
    ],
)
def test_stream_recovers_from_failure_and_handles_late_files(
    spark, database, out, monkeypatch, job, source
):
    tables = generate_edge_case_tables()
    rows = tables[source.name]
    data_dir = database(**{**tables, source.name: rows[2::3]})

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        inject_failure_before_commit(patch)
        job(spark, data_dir, out.root.path)
    for part in (1, 0):
        late_file = Path(data_dir, f"{source.name}.parquet", f"late-{part}.parquet")
        write_table(late_file, source, rows[part::3])
    result_df = job(spark, data_dir, out.root.path, pace=Pace(files_per_batch=1))

    assert_matches_sql(result_df, getattr(sql, job.__name__.upper()), data_dir)
    if source is IMPORT_LINES:
        rejected_df = out.read("rejected_booking_lines")
        assert (
            rejected_df.count() == rejected_df.select("raw_id").distinct().count() > 0
        )


def test_deleted_key_stays_deleted_after_compaction(spark, out, monkeypatch):
    def make_changes_df(*rows):
        return create_local_dataframe(
            spark, rows, f"{COUNTRIES.ddl}, version long, deleted boolean"
        )

    table = sinks.MergedTable(out, COUNTRIES, "replica")
    table.create(
        create_local_dataframe(spark, [(1, "a"), (2, "b"), (3, "c")], COUNTRIES.ddl)
    )
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "COMPACT_FROM_BYTES", 0)
        table.merge(make_changes_df((1, None, 9, True), (2, "new", 9, False)))
    assert out.read("replica_changes").isEmpty()

    table.merge(make_changes_df((1, "late", 8, False), (2, "late", 8, False)))

    assert_rows_equal(table.read(), [(2, "new", 9), (3, "c", None)])


def test_monthly_totals_are_rebuilt_when_lines_are_republished(spark, database):
    data_dir = database(
        bookings=[(1, None, NOON)],
        booking_lines=[make_booking_line(1, 1), make_booking_line(2, 1)],
    )
    assert_rows_equal(
        jobs.stream_monthly_revenue(spark, data_dir, data_dir), [("2026-06", 2, 20)]
    )
    booking_tables_cleanup(spark, data_dir, data_dir)
    assert_rows_equal(
        jobs.stream_monthly_revenue(spark, data_dir, data_dir), [("2026-06", 2, 20)]
    )


def test_running_stream_switches_to_new_table_version(
    spark, database, out, monkeypatch
):
    monkeypatch.setattr(feed, "_SECONDS_BETWEEN_LOOKS", 1)
    store = TableStore(spark, database(countries=[(1, "a"), (2, "b")]))
    processed_batches = []

    def republish_then_fail(batch_df, batch):
        processed_batches.append((batch.number, batch_df.count()))
        if len(processed_batches) > 1:
            raise InterruptedError("stopped on purpose")
        store.write(COUNTRIES.name, store.read(COUNTRIES).limit(1))

    with pytest.raises(StreamingQueryException, match="on purpose"):
        source = Feed(store, COUNTRIES, lambda df: df)
        feed.consume(
            source, republish_then_fail, out, "countries", Pace(every="1 second")
        )
    assert processed_batches == [(0, 2), (0, 1)]


def test_reassigned_line_is_removed_from_old_booking_after_partial_failure(
    spark, database, out, monkeypatch
):
    def merge_totals_only(table, changes_df):
        if "line_id" in changes_df.columns:
            raise InterruptedError("stopped on purpose")
        original_merge(table, changes_df)

    original_merge = sinks.MergedTable.merge
    log = [
        make_change(1, "booking_lines", "update", **make_booking_line(1, 8, "7")),
        make_change(2, "booking_lines", "update", **make_booking_line(1, 9, "-1")),
    ]
    data_dir = database(
        booking_lines=[make_booking_line(1, 7), make_booking_line(2, 8)], desk_log=log
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(sinks.MergedTable, "merge", merge_totals_only)
        corrections.stream_line_corrections(spark, data_dir, out.root.path)

    assert_rows_equal(
        corrections.stream_line_corrections(spark, data_dir, out.root.path),
        [(8, 2, 17)],
    )
    assert_rows_equal(
        out.read("rejected_line_changes").select("seq", "error_code"), [(2, 4025)]
    )
