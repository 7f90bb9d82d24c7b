"""Test helpers for building input tables, running DuckDB queries and comparing results."""

import shutil
from collections import Counter, namedtuple
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from litcurate.sinks import parts
from litcurate.sinks.tables import Table
from litcurate.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. `schema` is an input table name or a DDL string."""
    fields = (field.split() for field in SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(directory, table, rows, name=None):
    """Write tuples to a Parquet file using an input table's schema and return the file path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    path = f"{directory}/{name or table}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return path


def put_files(directory, contents):
    """Write {relative path: bytes} below a folder."""
    for name, content in contents.items():
        Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, name).write_bytes(content)


@contextmanager
def stopped_at(table, after_writing=False):
    """Inject a failure just before, or just after, the enclosed job writes to the named table."""
    original_write = Table._write

    def failing_write(self, *args):
        if not self.path.endswith(f"/{table}"):
            return original_write(self, *args)
        if after_writing:
            original_write(self, *args)
        raise InterruptedError("stopped by the test")

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def read_table_rows(data_dir, table):
    """Read an input table as a list of named tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    row_type = namedtuple(table, arrow_table.column_names)
    return [row_type(**row) for row in arrow_table.to_pylist()]


def sql_result(data_dir, query, **table_overrides):
    """Run a DuckDB query and return its (column name, Spark type) pairs and its rows.

    Tables are read from the Parquet files in `data_dir` unless overridden with lists of tuples.
    """
    with duckdb.connect() as connection:
        for table in {file.stem for file in Path(data_dir).glob("*.parquet")} - set(
            table_overrides
        ):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for table, table_rows in table_overrides.items():
            connection.register(table, make_arrow_table(table, table_rows))
        result = connection.sql(query)
        types = [_SPARK_TYPES.get(str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(data_dir, query, **table_overrides):
    return sql_result(data_dir, query, **table_overrides)[1]


def rows(df, *columns):
    """Collect a DataFrame, or the selected columns, into a sorted list of tuples."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(actual, expected):
    """Assert equal rows, including duplicates, ignoring order and float rounding errors."""

    def non_float_key(row):
        return repr([None if isinstance(value, float) else value for value in row])

    actual, expected = (
        sorted(map(tuple, side), key=non_float_key) for side in (actual, expected)
    )
    actual_keys, expected_keys = (
        Counter(map(non_float_key, side)) for side in (actual, expected)
    )
    assert (
        list(actual_keys - expected_keys)[:5],
        list(expected_keys - actual_keys)[:5],
    ) == ([], [])
    for got, want in zip(actual, expected):
        assert got == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in want
        )


def assert_result(df, data_dir, expected, convert=tuple):
    """Assert that a DataFrame matches a DuckDB query or a brute-force function of `data_dir`.

    DuckDB row numbers are 64-bit, so a bigint column in the query may be an int in the DataFrame.
    """
    if callable(expected):
        expected_rows = expected(data_dir)
        if hasattr(expected, "columns"):
            assert ", ".join(map(" ".join, df.dtypes)) == expected.columns
    else:
        columns, expected_rows = sql_result(data_dir, expected)
        downcasts = {
            (name, "bigint"): (name, dtype)
            for name, dtype in df.dtypes
            if dtype == "int"
        }
        assert df.dtypes == [downcasts.get(column, column) for column in columns]
    assert_same_rows(map(convert, df.collect()), expected_rows)


def _find_plan_nodes(plan, node_type):
    """Yield the nodes of the given type in an executed physical plan."""
    class_name = plan.getClass().getSimpleName()
    if class_name == node_type:
        yield plan
    if class_name == "AdaptiveSparkPlanExec":
        children = [plan.executedPlan()]
    elif class_name.endswith("QueryStageExec"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
    for child in children:
        yield from _find_plan_nodes(child, node_type)


@contextmanager
def _before_each_write(inspect):
    def wrap_write(write):
        def wrapper(writer, *args, **kwargs):
            # Spark can drop a redundant repartition under a write, but not at the root of a plan.
            # Adding a coalesce on top allows the same optimization here.
            inspect(writer._df.coalesce(1))
            return write(writer, *args, **kwargs)

        return wrapper

    patches = {
        name: wrap_write(getattr(DataFrameWriter, name))
        for name in ("parquet", "saveAsTable")
    }
    with patch.multiple(DataFrameWriter, **patches):
        yield


@contextmanager
def shuffled_rows(column):
    """Yield a list that collects the row count of each shuffle of `column` in enclosed writes."""
    counts = []

    def collect_metrics(df):
        execution = df._jdf.queryExecution()
        if f"{column}#" in execution.analyzed().toString():
            execution.toRdd().count()
            for exchange in _find_plan_nodes(
                execution.executedPlan(), "ShuffleExchangeExec"
            ):
                if column in exchange.schema().fieldNames():
                    counts.append(
                        exchange.metrics().apply("shuffleRecordsWritten").value()
                    )

    with _before_each_write(collect_metrics):
        yield counts


@contextmanager
def scanned_rows(table):
    """Yield a list that collects the row count of each scan of `table` in enclosed writes."""
    counts = []

    def collect_metrics(df):
        execution = df._jdf.queryExecution()
        if any(f"/{table}/" in file for file in df.inputFiles()):
            execution.toRdd().count()
            for scan in _find_plan_nodes(
                execution.executedPlan(), "FileSourceScanExec"
            ):
                if f"/{table}/" in scan.relation().location().rootPaths().toString():
                    counts.append(scan.metrics().apply("numOutputRows").value())

    with _before_each_write(collect_metrics):
        yield counts


def superseded_folders(spark, output_dir):
    """List the part directories superseded by later writes in all tables under `output_dir`."""
    tables = {
        part.parent for part in Path(output_dir).glob(f"**/{parts.PART_COLUMN}=*")
    }
    return [
        path
        for table in tables
        for path in parts.list_superseded_parts(spark, str(table))
    ]


def copy_without_folders(output_dir, excluded_dirs, destination):
    """Copy an output directory, excluding the given subdirectories to simulate their deletion."""
    excluded_paths = {Path(path.removeprefix("file:")) for path in excluded_dirs}
    assert all(path.is_dir() for path in excluded_paths)

    def ignore_excluded(parent, names):
        return [name for name in names if Path(parent, name) in excluded_paths]

    shutil.copytree(output_dir, destination, ignore=ignore_excluded)
    return str(destination)


def physical_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
