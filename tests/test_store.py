"""Tests for table versioning, staged writes and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tablewarden.errors import MissingTableError
from tablewarden.schema.hostel import COUNTRIES
from tablewarden.sources.scratch import (
    release_materialized,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tablewarden.sources.store import TableStore
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_table


def test_table_can_be_overwritten_by_query_that_reads_it(spark, database):
    data_dir = database(countries=[(1, "Norvia"), (2, "Sudria")])
    store = TableStore(spark, data_dir)

    store.write(COUNTRIES.name, store.read(COUNTRIES).where("country_id = 2"))

    assert_rows_equal(store.read(COUNTRIES), [(2, "Sudria")])
    assert len(read_table(data_dir, COUNTRIES.name)) == 2


def test_missing_table_raises_on_read_but_not_on_read_or_empty(out):
    assert out.read_or_empty(COUNTRIES).columns == COUNTRIES.columns
    with pytest.raises(MissingTableError):
        out.read(COUNTRIES)


def test_nothing_is_published_when_one_write_fails(spark, out):
    out.write("first", spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('broken on purpose')) AS id"
    )

    with pytest.raises(PySparkException, match="broken on purpose"):
        out.write_all({"first": spark.range(5), "second": failing_df})

    assert out.read("first").count() == 1
    assert out.find("second") is None
    assert len(list(Path(out.root.path, "first").iterdir())) == 1


def test_uncommitted_files_from_interrupted_run_are_ignored(spark, out):
    out.write("numbers", spark.range(1))
    spark.range(9).write.parquet(out.next_version("numbers", "draft-stopped").path)
    assert out.read("numbers").count() == 1
    out.write("numbers", spark.range(2))
    assert out.read("numbers").count() == 2


def test_retention_only_deletes_versions_from_current_run(spark, out):
    TableStore(spark, out.root.path).write("numbers", spark.range(1))
    for row_count in (2, 3):
        out.write("numbers", spark.range(row_count))

    out.retire_own_versions("numbers", keep=1)

    remaining_versions = sorted(
        int(path.name[1:10]) for path in Path(out.root.path, "numbers").iterdir()
    )
    assert remaining_versions == [1, 3]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        path = Path(urlparse(file).path)
        assert path.exists()
        assert path.is_relative_to(urlparse(checkpoint_dir).path)
    assert not path.exists()


def test_retained_table_exists_until_outer_scope_exits(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            retained_df = retain(materialize(spark.range(3)))
        assert retained_df.count() == 3
    assert not Path(urlparse(retained_df.inputFiles()[0]).path).exists()


def test_release_materialized_only_deletes_scratch_tables(spark, out):
    published_df = out.write("numbers", spark.range(3))
    scratch_df = materialize(spark.range(3))
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (published_df, scratch_df)
    ]

    release_materialized(published_df, scratch_df)

    assert [file.exists() for file in files] == [True, False]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
