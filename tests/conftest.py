import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from litcurate import sizing
from litcurate.session import build_session
from litcurate.sources.tables import SCHEMAS
from tests import odd_rows
from tests.support import assert_result, write_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so these settings reduce per-job overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("litcurate-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session that forces large-input plans: no broadcast joins and many salted keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set(sizing.BROADCAST_SETTING, "-1")
    session.conf.set(sizing.TINY_INPUT_SETTING, "0")
    session.conf.set(sizing.ROWS_PER_SALT_SETTING, "2")
    session.conf.set(sizing.PUSHED_KEYS_SETTING, "2")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd tables")
    for table, rows in odd_rows.tables().items():
        write_table(folder, table, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture(scope="session")
def in_every_setting(spark, large_scale, sample_tables, odd_tables, empty_tables):
    """Run `test(session, folder)` on sample, odd and empty tables, and with large-scale plans."""
    scenarios = {
        "odd rows": (spark, odd_tables),
        "sample tables": (spark, sample_tables),
        "empty tables": (spark, empty_tables),
        "odd rows with large-scale plans": (large_scale, odd_tables),
    }

    def run(test):
        with ThreadPoolExecutor(len(scenarios)) as pool:
            futures = {
                name: pool.submit(test, *scenario)
                for name, scenario in scenarios.items()
            }
        for name, future in futures.items():
            if error := future.exception():
                error.add_note(f"on the {name}")
                raise error

    return run


@pytest.fixture(scope="session")
def check(in_every_setting):
    """Compare a query with a DuckDB statement or a brute-force function in every scenario."""

    def run(query, expected, convert=tuple):
        in_every_setting(
            lambda session, folder: assert_result(
                query(session, folder), folder, expected, convert
            )
        )

    return run
