"""Plain Parquet tables with crash-safe overwrite and append."""

import hashlib
import uuid
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litcurate.filesystem import qualify_path
from litcurate.sinks import parts
from litcurate.sinks.parts import PART_COLUMN, Part
from litcurate.sizing import bucket_count


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet Bloom filter options so multi-value lookups on `column` can skip row groups."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.00001",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


class Table:
    """A Parquet table with one numbered directory per write, optionally partitioned within each.

    A job that writes several tables uses the same run number for all of them and commits the run
    by writing one table last. It reads the others with `through` set to that table's last run, so
    writes from an interrupted run are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._options = options or {}

    def last_run(self) -> int:
        """Return the latest committed run number, or 0 if the table has never been written."""
        return parts.last_run(self.spark, self.path)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the committed rows, optionally as of run `through` (inclusive)."""
        active_parts = parts.list_active_parts(self.spark, self.path, through)
        if active_parts:
            return self._scan(active_parts)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(null_cols).filter(F.lit(False))

    def append(self, rows: DataFrame, run: int | None = None) -> None:
        """Append `rows`, superseding any earlier attempt at `run`."""
        self._write(rows, parts.APPEND_KIND, run)

    def replace(self, rows: DataFrame, run: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, parts.FULL_KIND, run)

    def last_written(self) -> DataFrame:
        """Read only the rows from the latest committed write."""
        return self._scan(parts.list_active_parts(self.spark, self.path)[-1:])

    def _write(self, rows: DataFrame, kind: str, run: int | None) -> None:
        self._save(
            rows.to(self.schema), parts.next_part_path(self.spark, self.path, kind, run)
        )

    def _save(self, rows: DataFrame, part_path: str) -> None:
        writer = parts.part_writer(rows).options(**self._options)
        writer.parquet(part_path, partitionBy=self._partition_by)

    def _scan(self, active_parts: list[Part]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        part_paths = [part.path for part in active_parts]
        if self._partition_by:
            return (
                reader.option("basePath", self.path)
                .parquet(*part_paths)
                .drop(PART_COLUMN)
            )
        return reader.parquet(*part_paths)


class BucketedTable(Table):
    """A table bucketed by `key`, so joins, aggregations and windows on that key avoid a shuffle.

    Spark gets bucketing metadata only from its catalog, so reads register the directory as an
    external table. The bucket count is fixed by the first write and stored alongside the data,
    which lets any later session re-register the table, with or without a persistent metastore.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ) -> None:
        super().__init__(spark, path, schema)
        self._key = key

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Co-partition `rows` with this table. A join with more partitions would shuffle the table."""
        return rows.repartition(self._buckets, self._key)

    @cached_property
    def _buckets(self) -> int:
        metadata_path = f"{self.path}/_buckets"
        if parts.read_metadata(self.spark, metadata_path) is None:
            parts.write_metadata(self.spark, metadata_path, bucket_count(self.spark))
        return parts.read_metadata(self.spark, metadata_path)

    def _save(self, rows: DataFrame, part_path: str) -> None:
        table_name = f"litcurate_{uuid.uuid4().hex}"
        writer = parts.part_writer(self.aligned(rows)).bucketBy(
            self._buckets, self._key
        )
        writer.sortBy(self._key).saveAsTable(
            table_name, "parquet", path=qualify_path(self.spark, part_path)
        )
        rows.sparkSession.sql(f"DROP TABLE {table_name}")

    def _scan(self, active_parts: list[Part]) -> DataFrame:
        location = (
            qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        table_ddl = (
            f"({columns_ddl}, {PART_COLUMN} string) USING parquet PARTITIONED BY ({PART_COLUMN}) "
            f"CLUSTERED BY ({self._key}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        table_name = f"litcurate_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        self.spark.catalog.recoverPartitions(table_name)
        return (
            self.spark.table(table_name)
            .filter(F.col(PART_COLUMN).isin([p.name for p in active_parts]))
            .drop(PART_COLUMN)
        )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that `save_table` wrote to `path`."""
    return spark.read.parquet(parts.get_current_part_path(spark, path))
