"""Build the merged result with every manifest column, including those not in the known schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import mirror_path
from litcurate.operators.catalog import build_live_catalog, union_lines
from litcurate.operators.joins import lookup_join
from litcurate.operators.merge import join_catalog
from litcurate.plans.mirror import Mirror, find_mirror
from litcurate.plans.quarantine import quarantine
from litcurate.scratch import measure
from litcurate.sinks.csv import write_records
from litcurate.sinks.tables import save_table
from litcurate.sizing import repartition_if_single_split
from litcurate.sources import manifests as reader
from litcurate.sources.files import with_content
from litcurate.sources.inputs import is_table, read_input

log = logging.getLogger(__name__)

# Headings are collected to the driver to build the CSV header. Exceeding this limit fails the job.
MAX_HEADINGS = 10_000

_PMID_HEADING = reader.HEADINGS["pmid"]
_RESERVED_COLUMNS = ("manifest_path", "article_path", "queries")


def _read_mirror_manifests(mirror: Mirror) -> tuple[DataFrame, list[DataFrame]]:
    """Return a mirror's raw manifests, plus the parsed lines of seed manifests with no raw content."""
    seed_manifests = mirror.still_held(mirror.seed.manifests().dropna())
    map_args = [
        expr
        for column, heading in reader.HEADINGS.items()
        for expr in (F.lit(heading), F.col(column).cast("string"))
    ]
    seed_lines = mirror.still_held(mirror.seed.lines())
    fallback_lines = lookup_join(
        seed_lines, seed_manifests.select("manifest_path"), ["manifest_path"], "anti"
    )
    manifests = union_lines([mirror.landed(), seed_manifests])
    return manifests, [fallback_lines.withColumn("fields", F.create_map(*map_args))]


def _read_raw_manifests(spark: SparkSession, location: str) -> DataFrame:
    if is_table(location):
        path = mirror_path(F.col("grp"), F.col("manifest_name"))
        if "manifest_bytes" not in spark.read.parquet(location).columns:
            raise ValueError(
                f"{location} is no table of packages, so it has no further columns"
            )
        return read_input(spark, "packages", location).withColumn("manifest_path", path)
    files, metrics = measure(
        reader.list_manifests(spark, location), manifests=F.count("*")
    )
    if not metrics["manifests"]:
        reader.require_empty(spark, location)
    path = F.concat(F.lit(location.rstrip("/")), "name")
    return (
        with_content(files)
        .select(path, "content")
        .toDF("manifest_path", "manifest_bytes")
    )


def merge_all_columns(
    location: str,
    matched_articles: DataFrame,
    output: str,
    order: str,
    single_file: bool,
) -> DataFrame:
    """Join the matched articles with the raw manifests from a mirror or a packages table.

    `output/merged` has one `fields` map per `pmid`, with empty values stored as null.
    `output/merged_csv` has the fields as columns; `output/unreadable_manifests` lists the rejects.
    """
    spark = matched_articles.sparkSession
    mirror = find_mirror(spark, location)
    manifests, fallback_dfs = (
        _read_mirror_manifests(mirror)
        if mirror
        else (_read_raw_manifests(spark, location), [])
    )
    manifests = repartition_if_single_split(
        manifests.select("manifest_path", "manifest_bytes")
    )
    rejects = reader.rejected_manifests(manifests, "manifest_path")
    quarantine(rejects, f"{output}/unreadable_manifests")

    headings = reader.manifest_headings(manifests)
    for lines in fallback_dfs:
        headings = headings.union(
            lines.limit(1).select(F.explode(F.map_keys("fields")))
        ).distinct()
    names = sorted(name for (name,) in headings.limit(MAX_HEADINGS + 1).collect())
    if len(names) > MAX_HEADINGS:
        raise ValueError(
            f"the manifests at {location} have more than {MAX_HEADINGS} headings"
        )
    names = [name for name in names if name not in (_PMID_HEADING, *_RESERVED_COLUMNS)]

    lines = reader.manifest_lines(manifests, "manifest_path", all_columns=True)
    catalog = build_live_catalog(union_lines([lines, *fallback_dfs]), order)
    manifest_values = F.transform(
        F.lit(names).cast("array<string>"), lambda name: F.col("fields")[name]
    )
    values = F.transform(
        F.concat(manifest_values, F.array(*_RESERVED_COLUMNS)),
        lambda v: F.when(v != "", v),
    )
    fields = F.map_from_arrays(F.lit([*names, *_RESERVED_COLUMNS]), values).alias(
        "fields"
    )
    merged = save_table(
        join_catalog(matched_articles, catalog).select("pmid", fields),
        f"{output}/merged",
    )

    record = F.array_prepend(
        F.map_values("fields"), F.col("pmid").cast("string")
    ).alias("record")
    header = [_PMID_HEADING, *names, *_RESERVED_COLUMNS]
    records = merged.select("pmid", record)
    export_path = write_records(records, header, f"{output}/merged_csv", single_file)
    log.info("merged %d columns, exported to %s", len(header), export_path)
    return merged
