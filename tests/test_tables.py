from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from litcurate import scratch, sizing
from litcurate.filesystem import exists
from litcurate.session import run_concurrently
from litcurate.sinks import parts
from litcurate.sinks.tables import BucketedTable, Table, load_table, save_table
from tests.support import make_df, physical_plan, rows

SCHEMA = "key string, version int"


def test_unwritten_table_is_empty_with_declared_schema(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/none", SCHEMA)
    assert (table.last_run(), rows(table.read())) == (0, [])
    assert table.read().dtypes == [("key", "string"), ("version", "int")]
    with pytest.raises(FileNotFoundError):
        load_table(spark, table.path)


def test_table_can_be_overwritten_with_data_read_from_it(spark, tmp_path):
    original_df = save_table(make_df(spark, SCHEMA, [("a", 1)]), str(tmp_path))
    save_table(original_df.withColumn("version", F.col("version") + 1), str(tmp_path))
    assert rows(load_table(spark, str(tmp_path))) == [("a", 2)]
    assert rows(original_df) == [("a", 1)]
    assert parts.list_superseded_parts(spark, str(tmp_path)) == [
        f"{tmp_path}/part=00000001-001-full"
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("version", F.col("key").cast("int")))
    assert rows(table.read()) == [("a", 1)]
    table.append(make_df(spark, SCHEMA, [("b", 1)]))
    assert (table.last_run(), rows(table.read())) == (2, [("a", 1), ("b", 1)])


def test_retried_run_replaces_previous_attempt(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    for run, key in [(1, "a"), (2, "lost"), (2, "b")]:
        table.append(make_df(spark, SCHEMA, [(key, run)]), run)
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    assert rows(table.read(through=1)) == [("a", 1)]


def test_partition_pruning_applies_across_all_writes(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/a b", SCHEMA, partition_by="key")
    for version in (1, 2):
        table.append(make_df(spark, SCHEMA, [("007", version), ("b", version)]))
    table.append(make_df(spark, SCHEMA, []))
    filtered_df = table.read().filter("key = '007'")
    assert rows(filtered_df, "key", "version") == [("007", 1), ("007", 2)]
    assert "PartitionFilters: [isnotnull(key" in physical_plan(filtered_df)
    with pytest.raises(ValueError, match="several parts"):
        load_table(spark, table.path)


def test_bucketed_table_keeps_bucket_count_from_first_write(spark, tmp_path):
    for version, num_buckets in enumerate(["3", "5"]):
        session = spark.newSession()
        session.conf.set(sizing.BUCKETS_SETTING, num_buckets)
        table = BucketedTable(session, f"{tmp_path}/it's 100%", SCHEMA, "key")
        with pytest.raises(PySparkException):
            table.append(
                make_df(session, SCHEMA, [("a", 1)]).withColumn("version", F.lit(1) / 0)
            )
        table.append(make_df(session, SCHEMA, [(key, version) for key in "abcdefg"]))
    counts_df = table.read().groupBy("key").count()
    assert rows(counts_df) == [(key, 2) for key in "abcdefg"]
    assert "Exchange" not in physical_plan(counts_df) and "out of 3" in physical_plan(
        counts_df
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert Path(scratch.shared_folder(spark).removeprefix("file:")).as_posix() in file


def test_only_scratch_tables_created_in_scope_are_deleted(spark):
    def write_scratch_file():
        (file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
        return file

    existing_file = write_scratch_file()
    with scratch.discarding_scratch(spark):
        scoped_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
    assert [exists(spark, file) for file in (existing_file, *scoped_files)] == [
        True,
        False,
        False,
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
