"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``."""
    folder = Folder(spark, _get_scratch_root(spark))
    if (tracked_folders := _scope.get()) is not None:
        tracked_folders.append(folder)
    return folder.path(folder.new_subfolder(f"tillhouse-{purpose}-"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, invalidating any DataFrames that read them."""
    tracked_folders: list[Folder] = []
    token = _scope.set(tracked_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in tracked_folders:
            folder.remove_new_subfolders()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder as Parquet and read them back.

    This truncates the lineage, isolates the result from later changes to its sources, and gives
    the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(build: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    outer_scope = _scope.get()
    with scratch_scope():
        df = build(*args)
        token = _scope.set(outer_scope)
        try:
            return materialize(df)
        finally:
            _scope.reset(token)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger GC to free shuffle files, which Spark keeps until their plans are garbage collected."""
    gc.collect()
    getattr(spark._jvm, "java.lang.System").gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
