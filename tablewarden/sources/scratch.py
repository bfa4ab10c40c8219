"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tablewarden.frames import Tables, run_concurrently, get_spark_session
from tablewarden.session import is_local
from tablewarden.sources.folder import Folder, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps each shared path to the scratch root that this process created under it.
_app_scratch_paths: dict[str, str] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder, accessible to all executors and deleted on application exit."""
    shared_path = _get_shared_path(spark)
    if shared_path not in _app_scratch_paths:
        folder = ManagedFolder(Folder(spark, shared_path), "tablewarden")
        folder.remove_on_exit()
        _app_scratch_paths[shared_path] = folder.path
    folder = ManagedFolder(Folder(spark, _app_scratch_paths[shared_path]), prefix)
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Yields a function that exempts a materialized DataFrame, such as the block's result, from this
    scope's cleanup.
    """
    parent_folders = _scoped_folders.get()
    scope_folders = []

    def retain(df: DataFrame) -> DataFrame:
        scope_folders.remove(_materialized_folders[df])
        if parent_folders is not None:
            parent_folders.append(_materialized_folders[df])
        return df

    token = _scoped_folders.set(scope_folders)
    try:
        yield retain
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table with the given Parquet `options` and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table
    supports column pruning and gives the planner its actual size, so it is broadcast if it is
    small and shuffled otherwise.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.options(**options).parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`.

    Call this only once nothing will read them again. Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def materialize_all(tables: Tables) -> dict[str, DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    materialized_dfs = run_concurrently(
        get_spark_session(tables), materialize, tables.values()
    )
    return dict(zip(tables, materialized_dfs, strict=True))


def _get_shared_path(spark: SparkSession) -> str:
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir
    if checkpoint_dir := spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
