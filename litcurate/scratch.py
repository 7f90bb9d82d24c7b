"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from litcurate.filesystem import make_directory, qualify_path, remove_directory

_MAX_BUCKETS = 100_000
_written: ContextVar[list[str]] = ContextVar("scratch_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="litcurate-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/litcurate-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage and lets Spark plan downstream stages using the table's actual size.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    rows.write.parquet(scratch_path, compression=compression)
    _written.get([]).append(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def materialize_pages(
    spark: SparkSession, schema: str, pages: Iterable[list]
) -> DataFrame:
    """Append pages of rows to a scratch table, one in memory at a time, and read it back."""
    scratch_path = new_scratch_path(spark, "step")
    make_directory(spark, scratch_path)
    _written.get([]).append(scratch_path)
    for page in pages:
        spark.createDataFrame(page, schema).coalesce(1).write.parquet(
            scratch_path, mode="append"
        )
    return spark.read.schema(schema).parquet(scratch_path)


@contextmanager
def bucketed(
    rows: DataFrame, key: str, buckets: int, compression: str
) -> Iterator[DataFrame]:
    """Yield `rows` as a temporary bucketed table that can be joined on `key` without a shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should contain
    only a few keys.
    """
    spark = rows.sparkSession
    table_name = f"litcurate_{uuid.uuid4().hex}"
    scratch_path = new_scratch_path(spark, "step")
    writer = rows.write.bucketBy(min(buckets, _MAX_BUCKETS), key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=qualify_path(spark, scratch_path),
        compression=compression,
    )
    _written.get([]).append(scratch_path)
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected by the next action on the returned DataFrame."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def measure(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that were materialized within this context."""
    scratch_paths: list[str] = []
    token = _written.set(scratch_paths)
    try:
        yield
    finally:
        _written.reset(token)
        for scratch_path in scratch_paths:
            remove_directory(spark, scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions within this context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
