"""Tests for backups, migration, file formats and storage layout."""

import csv
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewarden.errors import IncompleteBackupError, VerificationError
from tablewarden.frames import create_local_dataframe
from tablewarden.operators.reconcile import find_mismatched_tables
from tablewarden.plans.storage import backups, migration, upkeep
from tablewarden.schema.hostel import BOOKINGS, COUNTRIES, GUESTS, HOSTEL_TABLES
from tablewarden.sources.backup import write_backup
from tablewarden.sources.formats import read_as_format, write_as_format
from tablewarden.sources.layout import MAX_LISTED_KEYS, filter_by_join_keys
from tablewarden.sources.store import TableStore
from tests.support.awkward import SPECIAL_STRINGS, TIMESTAMPS
from tests.support.compare import assert_rows_equal, to_multiset
from tests.support.tables import read_table, write_table


def list_parquet_files(store, name):
    return sorted(Path(store.locate(name).path).rglob("*.parquet"))


def test_backup_restore_round_trip(spark, awkward_dir, out, tmp_path):
    backups.database_backup(spark, awkward_dir, str(tmp_path / "backup"))
    backups.database_restore(spark, str(tmp_path / "backup"), out.root.path)

    for table in backups.ALL_TABLES:
        original = pq.read_table(f"{awkward_dir}/{table.name}.parquet")
        restored = pq.read_table(list_parquet_files(out, table.name))
        assert restored.schema.types == original.schema.types
        assert to_multiset(restored) == to_multiset(original)


def test_restore_rejects_backup_with_missing_marker_or_rows(spark, out, tmp_path):
    backup_store = TableStore(spark, str(tmp_path / "backup"))
    countries_df = create_local_dataframe(
        spark, [(1, "Norvia"), (2, "Sudria")], COUNTRIES.ddl
    ).coalesce(1)
    backup_store.write(COUNTRIES.name, countries_df)
    with pytest.raises(IncompleteBackupError, match="isn't marked"):
        backups.database_restore(spark, backup_store.root.path, out.root.path)

    write_backup(backup_store, {COUNTRIES: countries_df})
    (file,) = list_parquet_files(backup_store, COUNTRIES.name)
    file.unlink()
    with pytest.raises(IncompleteBackupError, match="0 of 2 rows"):
        backups.database_restore(spark, backup_store.root.path, out.root.path)
    assert out.find(COUNTRIES.name) is None


def test_failed_migration_leaves_target_unchanged(spark, database, out, monkeypatch):
    migration.database_migration(
        spark, database(countries=[(1, "Norvia")]), out.root.path
    )
    declared_keys = dict(
        out.read("table_declarations").select("table_name", "declared_keys").collect()
    )
    assert declared_keys["bookings"][:2] == [
        "PRIMARY KEY (booking_id)",
        "FOREIGN KEY (guest_id) REFERENCES guests (guest_id) ON DELETE SET NULL",
    ]

    original_open_backup = migration.open_backup
    corrupted_tables = {
        "countries": create_local_dataframe(spark, [(2, "S?dria")], COUNTRIES.ddl)
    }
    monkeypatch.setattr(
        migration,
        "open_backup",
        lambda store: original_open_backup(store) | corrupted_tables,
    )
    with pytest.raises(VerificationError, match="countries"):
        migration.database_migration(
            spark, database(countries=[(2, "Südria")]), out.root.path
        )

    assert_rows_equal(out.read(COUNTRIES), [(1, "Norvia")])
    assert len(list(Path(out.root.path, COUNTRIES.name).iterdir())) == 1


def test_checksums_detect_shifted_nulls_and_differing_duplicate_rows(spark):
    def make_df(*rows):
        return create_local_dataframe(spark, rows, "a string, b string")

    null_in_b, null_in_a = ("x", None), (None, "x")
    source = {
        "same": make_df(null_in_b, null_in_a),
        "shifted": make_df(null_in_b),
        "pairs": make_df(null_in_b, null_in_b),
    }
    target = {
        "same": make_df(null_in_a, null_in_b),
        "shifted": make_df(null_in_a),
        "pairs": make_df(null_in_a, null_in_a),
    }
    assert find_mismatched_tables(source, target) == ["pairs", "shifted"]


@pytest.mark.parametrize("format_name", ["orc", "csv", "parquet"])
def test_format_round_trip_preserves_values(spark, database, tmp_path, format_name):
    guests = [
        {"guest_id": 0, "street": text}
        for text in (*SPECIAL_STRINGS, None, "nul\0", '""', "\ufeff")
    ]
    guests += [{"guest_id": 1, "created_at": timestamp} for timestamp in TIMESTAMPS]
    df = TableStore(spark, database(guests=guests)).read(GUESTS)

    write_as_format(df, GUESTS, str(tmp_path / "copy"), format_name)

    assert to_multiset(
        read_as_format(spark, GUESTS, str(tmp_path / "copy"), format_name)
    ) == to_multiset(df)


def test_partition_is_split_into_csv_files_within_size_limit(spark, database, tmp_path):
    guests = [{"guest_id": key, "street": 'two\n"lines";' * 50} for key in range(200)]
    df = TableStore(spark, database(guests=guests)).read(GUESTS).coalesce(1)

    write_as_format(df, GUESTS, str(tmp_path / "copy"), "csv", csv_bytes=10_000)

    contents = [path.read_bytes() for path in (tmp_path / "copy").glob("part-*")]
    assert max(map(len, contents)) <= 10_000
    assert all(
        content.startswith(b'"guest_id";') and content.count(b"guest_id") == 1
        for content in contents
    )
    assert to_multiset(
        read_as_format(spark, GUESTS, str(tmp_path / "copy"), "csv")
    ) == to_multiset(df)


def test_size_report_matches_file_sizes_on_disk(spark, sample_dir):
    def get_size_kb(name):
        size = Decimal(Path(sample_dir, f"{name}.parquet").stat().st_size)
        return (size / 1024).quantize(Decimal("0.01"), ROUND_HALF_UP)

    names = sorted(
        (table.name for table in HOSTEL_TABLES), key=get_size_kb, reverse=True
    )
    assert_rows_equal(
        upkeep.table_size_report(spark, sample_dir),
        [
            (n, len(read_table(sample_dir, n)), get_size_kb(n), rank)
            for rank, n in enumerate(names, 1)
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_lookup_tables_are_range_partitioned_by_id(spark, database, out):
    shuffled_ids = [i * 37 % 101 for i in range(101)]
    data_dir = database(
        persons=[{"person_id": key, "address_id": 100 - key} for key in shuffled_ids],
        addresses=[(key,) for key in shuffled_ids],
    )

    result_df = upkeep.person_address_lookup(
        spark, data_dir, out.root.path, person_id=10
    )

    assert_rows_equal(result_df.select("person_id", "address_id"), [(10, 90)])
    for name, column in (("persons", "person_id"), ("addresses", "address_id")):
        files = list_parquet_files(out, name)
        ids = [
            key
            for file in files
            for key in pq.read_table(file)[column].drop_null().to_pylist()
        ]
        assert len(files) > 1
        assert all(left <= right for left, right in pairwise(ids))


def test_join_key_filter_keeps_all_matches_above_key_limit(spark):
    keys_df = spark.range(0, 4 * MAX_LISTED_KEYS, 2)
    candidates_df = filter_by_join_keys(spark.range(1000), keys_df, "id")
    assert candidates_df.join(keys_df, "id").count() == keys_df.count()


def test_bookings_are_partitioned_by_month_and_sorted_by_guest(spark, awkward_dir, out):
    upkeep.bookings_arrival_layout(spark, awkward_dir, out.root.path)

    assert to_multiset(out.read(BOOKINGS)) == to_multiset(
        TableStore(spark, awkward_dir).read(BOOKINGS)
    )
    for file in list_parquet_files(out, BOOKINGS.name):
        arrow_table = pq.ParquetFile(file).read()
        guest_ids = arrow_table["guest_id"].drop_null().to_pylist()
        assert guest_ids == sorted(guest_ids)
        assert (
            len({str(arrival)[:7] for arrival in arrow_table["arrival"].to_pylist()})
            == 1
        )


def test_purge_compacts_files_and_truncates_without_predicate(spark, tmp_path, out):
    for booking_id in range(6):
        file = tmp_path / "bookings.parquet" / f"{booking_id}.parquet"
        write_table(file, BOOKINGS, [(booking_id, booking_id or None)])

    remaining_df = upkeep.purge_and_compact_bookings(
        spark, str(tmp_path), out.root.path, where="guest_id < 4"
    )

    assert_rows_equal(remaining_df.select("booking_id"), [(0,), (4,), (5,)])
    assert_rows_equal(out.read("purge_report"), [(3, 6, 1)])
    upkeep.purge_and_compact_bookings(spark, out.root.path, out.root.path)
    assert out.read(BOOKINGS.name).dtypes == remaining_df.dtypes
    assert out.read(BOOKINGS).isEmpty()


def test_converted_csv_preserves_strings_for_standard_csv_reader(
    spark, awkward_dir, out
):
    upkeep.storage_format_convert(spark, awkward_dir, out.root.path)

    text_by_line_id = {}
    for path in Path(out.locate("booking_lines_csv").path).glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            records = csv.DictReader(file, delimiter=";")
            text_by_line_id |= {
                int(row["line_id"]): row["service_text"] for row in records
            }
    lines = read_table(awkward_dir, "booking_lines")
    assert text_by_line_id == {row["line_id"]: row["service_text"] for row in lines}


def test_migration_rejects_target_or_dump_path_resolving_inside_source(
    spark, empty_dir, tmp_path
):
    (tmp_path / "link").symlink_to(empty_dir)
    for path in (
        f"file://{empty_dir}",
        f"{empty_dir}/x/..",
        f"{empty_dir}/x",
        f"{tmp_path}/link",
    ):
        for option in ("out_dir", "dump_dir"):
            with pytest.raises(ValueError, match="must not be the source"):
                migration.database_migration(spark, empty_dir, **{option: path})
