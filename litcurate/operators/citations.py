"""Citation graph analysis: node degrees, reachability from search hits, and PageRank."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.operators import joins
from litcurate.operators.graphs import breadth_first_search
from litcurate.operators.hit_lists import get_distinct_pmids, get_distinct_hit_pairs
from litcurate.scratch import materialize, measure
from litcurate.sizing import is_tiny

_STEPS_PER_TABLE = 4


def clean_links(links: DataFrame) -> DataFrame:
    """Deduplicate citations and drop unresolved links and self-citations."""
    resolved = links.filter(F.col("citing_pmid") != F.col("cited_pmid"))
    return resolved.select("citing_pmid", "cited_pmid").distinct()


def compute_degrees(links: DataFrame) -> DataFrame:
    """Compute out-degree (`n_references`) and in-degree (`n_cited_by`) from cleaned links."""
    endpoints = links.select(
        F.posexplode(F.array("citing_pmid", "cited_pmid")).alias("end", "pmid")
    )
    return endpoints.groupBy("pmid").agg(
        F.count_if(F.col("end") == 0).alias("n_references"),
        F.count_if(F.col("end") == 1).alias("n_cited_by"),
    )


def find_transitive_citations(hits: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(pmid, hops, via_pmid)` for articles that the hits cite directly or transitively."""
    resolved = links.filter(F.col("cited_pmid").isNotNull()).select(
        "citing_pmid", "cited_pmid"
    )
    return breadth_first_search(resolved, get_distinct_pmids(hits)).toDF(
        "pmid", "hops", "via_pmid"
    )


def _make_walk_step(
    links: DataFrame, degrees: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that distributes each `pmid`'s `walkers` evenly over its outgoing links."""
    out_degrees = degrees.select(F.col("pmid").alias("citing_pmid"), "n_references")
    edges = joins.lookup_join(links, out_degrees, ["citing_pmid"])
    edges, join_keys, hot_keys = (
        edges.withColumnRenamed("citing_pmid", "pmid"),
        ["pmid"],
        None,
    )
    if not is_tiny(edges):
        detected_hot_keys, metrics = measure(
            joins.find_hot_keys(edges, join_keys), articles=F.count("*")
        )
        if metrics["articles"]:
            edges = joins.add_salt(edges, detected_hot_keys, join_keys)
            join_keys, hot_keys = ["pmid", joins.SALT_COLUMN], detected_hot_keys
    # The explicit filter gives a step the same plan everywhere it is used, so it runs only once.
    edges = materialize(edges).filter(F.col("cited_pmid").isNotNull())
    incoming_walkers = F.sum(F.col("walkers") / F.col("n_references")).alias("walkers")

    def step(state: DataFrame) -> DataFrame:
        salted = (
            state
            if hot_keys is None
            else joins.replicate_per_salt(state, hot_keys, ["pmid"])
        )
        return (
            salted.join(edges, join_keys)
            .groupBy(F.col("cited_pmid").alias("pmid"))
            .agg(incoming_walkers)
        )

    return step


def _compute_random_walks(
    links: DataFrame, steps: int
) -> tuple[DataFrame, list[float]]:
    """Propagate a random walk from every article; a walk ends at an article with no references.

    Returns the expected `walkers` on each `pmid` after each `step`, and each step's total. Steps
    are materialized in batches, and the steps in a batch share one shuffle of the links.
    """
    degrees, metrics = measure(compute_degrees(links), articles=F.count("*"))
    walk_step = _make_walk_step(links, degrees)
    state = degrees.select("pmid", F.lit(1.0).alias("walkers"), F.lit(0).alias("step"))
    tables = [state]
    totals = [float(metrics["articles"])]
    for batch_start in range(1, steps + 1, _STEPS_PER_TABLE):
        batch, sum_exprs = [], {}
        for step in range(batch_start, min(batch_start + _STEPS_PER_TABLE, steps + 1)):
            state = walk_step(state).withColumn("step", F.lit(step))
            batch.append(state)
            sum_exprs[f"step_{step}"] = F.sum(
                F.when(F.col("step") == step, F.col("walkers"))
            )
        table, batch_totals = measure(reduce(DataFrame.union, batch), **sum_exprs)
        tables.append(table)
        totals.extend(batch_totals[name] or 0.0 for name in sum_exprs)
        state = table.filter(F.col("step") == step)
    return reduce(DataFrame.union, tables), totals


def compute_page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as `(pmid, score)` after exactly `iterations` from a uniform start.

    Each iteration propagates scores along the links, then adds a uniform term for teleportation
    and dangling nodes that restores the total to 1. The result is therefore a weighted sum of
    undamped random walks. Only the walks read the links: they need no global aggregate between
    steps, and they get sparser as they progress.
    """
    walks, totals = _compute_random_walks(materialize(clean_links(links)), iterations)
    weights: list[float] = []
    for _ in range(iterations + 1):
        damped_weights = [weight * damping for weight in weights]
        propagated_mass = sum(
            weight * total for weight, total in zip(damped_weights, totals[1:])
        )
        weights = [(1 - propagated_mass) / max(totals[0], 1), *damped_weights]
    score = F.sum(F.col("walkers") * F.lit(weights)[F.col("step")])
    return walks.groupBy("pmid").agg(score.alias("score"))


def rank_hits(links: DataFrame, hits: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each article in the graph with its PageRank and the number of searches that found it."""
    search_counts = (
        get_distinct_hit_pairs(hits)
        .groupBy("pmid")
        .agg(F.count("*").alias("n_searches"))
    )
    ranked = compute_page_rank(links, iterations).join(search_counts, "pmid", "left")
    return ranked.fillna(0, subset=["n_searches"])
