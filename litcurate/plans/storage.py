"""Report which store folders are safe to delete. The library never deletes them itself."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators.catalog import union_lines
from litcurate.operators.packages import compute_storage_by_group
from litcurate.plans.mirror import find_mirror
from litcurate.scratch import materialize
from litcurate.sinks.parts import list_superseded_parts
from litcurate.sinks.tables import save_table

log = logging.getLogger(__name__)


def reclaim_space(spark: SparkSession, mirror: str) -> DataFrame:
    """Release the snapshots that new baselines have superseded.

    Writes `mirror/released`, which lists whole folders that are safe to delete in any order.
    Also writes and returns `mirror/space`, with released and retained files and bytes per group.
    """
    store = find_mirror(spark, mirror)
    if store is None:
        raise FileNotFoundError(f"no sync has written a mirror to {mirror}")
    released = materialize(store.release())
    metric_columns = ("n_released", "released_bytes", "n_kept", "kept_bytes")
    group_stats = [
        compute_storage_by_group(
            released.dropna(subset=["file_path"]), *metric_columns[:2]
        ),
        compute_storage_by_group(store.files(), *metric_columns[2:]),
        store.wiped_groups(),
    ]
    report = (
        union_lines(group_stats)
        .groupBy("grp")
        .agg(
            F.max("wiped_in").isNotNull().alias("wiped"),
            *(F.zeroifnull(F.sum(column)).alias(column) for column in metric_columns),
        )
    )
    report = save_table(report.filter("n_released + n_kept > 0"), f"{store.path}/space")
    superseded = [
        (folder,)
        for table in store.tables()
        for folder in list_superseded_parts(spark, table)
    ]
    folders = released.select("folder").union(
        spark.createDataFrame(superseded, "folder string")
    )
    save_table(folders.distinct(), f"{store.path}/released")
    log.info("the folders that can be deleted are listed in %s/released", store.path)
    return report
