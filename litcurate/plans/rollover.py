"""Preview how fetched baselines would affect the catalog and search results once applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import MIRROR_ROOT
from litcurate.operators.catalog import union_lines
from litcurate.operators.joins import lookup_join, size_aware_join
from litcurate.operators.snapshots import (
    MANIFEST_KEY,
    extract_package_manifests,
    with_in_force_flag,
    find_withdrawn_articles,
)
from litcurate.plans.catalog import read_lines
from litcurate.scratch import materialize
from litcurate.sinks.tables import save_table
from litcurate.sources.inputs import read_input
from litcurate.sources.manifests import manifest_rejection_reason, manifest_lines

EFFECTS = ("dropped", "withheld", "replaced", "restored")

_CATALOG_RESOLUTION_COLUMNS = ("manifest_path", "line_no", "pmid", "retracted")


def find_pending_withdrawals(
    existing_lines: DataFrame, packages: DataFrame
) -> DataFrame:
    """Return the `find_withdrawn_articles` result of applying `packages` to `existing_lines`.

    Uses the same rules as an incrementally synced mirror: a baseline supersedes its group's
    earlier manifests, a fetched manifest replaces the existing lines with the same path, and
    manifests that cannot be decoded are ignored.
    """
    before = materialize(
        existing_lines.select(*_CATALOG_RESOLUTION_COLUMNS)
    ).withColumn("is_whole", F.lit(False))
    is_valid = manifest_rejection_reason(F.col("manifest_bytes")).isNull()
    fetched = (
        extract_package_manifests(packages)
        .filter(is_valid)
        .withColumn("is_whole", F.lit(True))
    )
    manifest_keys = (
        before.select(MANIFEST_KEY).union(fetched.select(MANIFEST_KEY)).distinct()
    )
    active_keys = materialize(
        with_in_force_flag(manifest_keys).filter("in_force").select(MANIFEST_KEY)
    )
    lines = union_lines(
        [before, manifest_lines(fetched, *MANIFEST_KEY).select(before.columns)]
    )
    after = size_aware_join(lines, active_keys, MANIFEST_KEY, "semi")
    return find_withdrawn_articles(before, after, active_keys)


def count_effects_by_search(withdrawals: DataFrame, hits: DataFrame) -> DataFrame:
    """Count distinct articles by effect for each hit list that contains a withdrawn article."""
    affected_hits = lookup_join(
        hits.select("hit_file", "pmid"),
        withdrawals.select("pmid", "effect"),
        ["pmid"],
        sparse=True,
    )
    counts = [
        F.count_if(F.col("effect") == effect).alias(f"n_{effect}") for effect in EFFECTS
    ]
    return affected_hits.distinct().groupBy("hit_file").agg(*counts)


def preview_rollover(
    spark: SparkSession,
    manifests: str,
    packages: str,
    output: str,
    hits: str | None = None,
) -> DataFrame:
    """Report which articles the fetched baselines would drop, withhold, replace or restore.

    The mirror in `manifests` is not modified. The articles are written to `output/withdrawals`.
    If `hits` is given, counts per hit list are also written to `output/affected_searches`, to show
    which search results will change.
    """
    existing_lines = read_lines(spark, manifests, MIRROR_ROOT)
    pending = find_pending_withdrawals(
        existing_lines, read_input(spark, "packages", packages)
    )
    withdrawals = save_table(pending, f"{output}/withdrawals")
    if hits:
        affected_searches = count_effects_by_search(
            withdrawals, read_input(spark, "hit_rows", hits)
        )
        save_table(affected_searches, f"{output}/affected_searches")
    return withdrawals
