"""Materialization of intermediate results in shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PENDING_CLEANUP: ContextVar[list[str]] = ContextVar("to_release")


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wayfold-")


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``<shared directory>/wayfold-<application id>``."""
    app_id = spark.conf.get("spark.app.id")
    return f"{_get_shared_dir(spark)}/wayfold-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute ``rows`` once by writing them to shared storage as Parquet and reading them back.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, it enables column pruning
    downstream and gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    _PENDING_CLEANUP.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame,
    prefix: str,
    n_buckets: int,
    keys: Sequence[str],
    sort_cols: Sequence[str],
) -> DataFrame:
    """Materialize rows bucketed by ``keys``, so windows, groups and joins on them avoid a shuffle.

    Input from ``repartition(n_buckets, *keys)`` produces one file per bucket. Spark only tracks
    bucketing for catalog tables, so the path is registered as a table until it has been loaded.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    table_name = f"wayfold_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(n_buckets, *keys).sortBy(*keys, *sort_cols)
    try:
        writer.saveAsTable(table_name, format="parquet", path=path)
        _PENDING_CLEANUP.get([]).append(path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within this context.

    Results may still depend on those tables, so write or collect them before exiting.
    """
    scratch_paths: list[str] = []
    token = _PENDING_CLEANUP.set(scratch_paths)
    try:
        yield
    finally:
        _PENDING_CLEANUP.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist them on exit. Lost partitions are recomputed as usual."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
