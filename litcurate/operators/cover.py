"""Greedy maximum coverage: select a few searches that together find the most articles."""

from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from litcurate.operators.hit_lists import (
    get_distinct_pmids,
    get_distinct_hit_pairs,
    compute_list_sizes,
)
from litcurate.operators.joins import lookup_join
from litcurate.scratch import materialize

# Limits on the Venn diagram regions collected to the driver and on the searches per diagram.
MAX_REGIONS = 1 << 20
_MAX_SHORTLIST = 62

_PICKS_SCHEMA = pa.schema(
    {
        "pick_no": pa.int32(),
        "hit_file": pa.string(),
        "n_new": pa.int64(),
        "n_covered": pa.int64(),
        "covered_share": pa.float64(),
    }
)


def _get_shortlist_length(candidates: list[Row]) -> int:
    """Count the candidates that fit in `MAX_REGIONS`: k lists form <= min(2^k, articles) regions."""
    totals = accumulate(
        candidate["n_articles"] for candidate in candidates[:_MAX_SHORTLIST]
    )
    return sum(
        min(2**k, total) <= MAX_REGIONS for k, total in enumerate(totals, start=1)
    )


def _iter_guaranteed_picks(
    uncovered: DataFrame, candidates: list[Row]
) -> Iterator[tuple[str, int]]:
    """Yield greedy picks until a search outside the shortlist could be the better choice.

    Spark counts the articles in each region of the shortlist's Venn diagram, which determines each
    shortlisted search's marginal gain after any picks. Gains never increase, so the best search
    outside the shortlist is an upper bound for the rest.
    """
    shortlist_length = _get_shortlist_length(candidates)
    names = sorted(candidate["hit_file"] for candidate in candidates[:shortlist_length])
    excluded = [
        (-row["n_articles"], row["hit_file"]) for row in candidates[shortlist_length:]
    ]
    bit_index = F.array_position(F.lit(names), F.col("hit_file")).cast("int") - 1
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    region_counts = (
        uncovered.filter(F.col("hit_file").isin(names))
        .groupBy("pmid")
        .agg(F.bit_or(bitmask).alias("region"))
        .groupBy("region")
        .count()
        .toArrow()
    )
    regions, sizes = (
        region_counts["region"].to_numpy(),
        region_counts["count"].to_numpy(),
    )
    while len(regions):
        region_masks = {
            name: regions & (1 << bit) > 0 for bit, name in enumerate(names)
        }
        best = min((-int(sizes[region_masks[name]].sum()), name) for name in names)
        if excluded and excluded[0] < best:
            return
        yield best[1], -best[0]
        regions, sizes = regions[~region_masks[best[1]]], sizes[~region_masks[best[1]]]


def compute_greedy_cover(hits: DataFrame, max_picks: int = 15) -> DataFrame:
    """Repeatedly pick the search that adds the most uncovered articles, breaking ties by name.

    The result matches the standard greedy algorithm, but one pass usually yields many picks.
    """
    uncovered = materialize(get_distinct_hit_pairs(hits))
    n_articles = get_distinct_pmids(uncovered).count()
    picks: list[tuple[str, int]] = []
    while len(picks) < max_picks:
        by_gain = compute_list_sizes(uncovered).orderBy(
            F.desc("n_articles"), "hit_file"
        )
        candidates = by_gain.limit(_MAX_SHORTLIST + 1).collect()
        if not candidates:
            break
        new_picks = dict(
            islice(
                _iter_guaranteed_picks(uncovered, candidates), max_picks - len(picks)
            )
        )
        picks.extend(new_picks.items())
        if len(picks) < max_picks:
            covered = get_distinct_pmids(
                uncovered.filter(F.col("hit_file").isin(*new_picks))
            )
            uncovered = materialize(
                lookup_join(uncovered, covered, ["pmid"], "left_anti")
            )

    rows, n_covered = [], 0
    for pick_no, (name, n_new) in enumerate(picks, start=1):
        n_covered += n_new
        values = (pick_no, name, n_new, n_covered, n_covered / n_articles)
        rows.append(dict(zip(_PICKS_SCHEMA.names, values)))
    return hits.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _PICKS_SCHEMA))
