"""Disease ontology operators: search terms, release diffs and hierarchy rollups.

`disorders` holds the records parsed by `sources.xml_files.parse_ontology`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.functions.terms import name_to_term
from litcurate.operators.graphs import compute_shortest_paths
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import first_per_key, add_global_row_number
from litcurate.operators.search import find_articles
from litcurate.scratch import materialize

_READING_ORDER = ("file_name", "position")


def vocabulary(disorders: DataFrame) -> DataFrame:
    """Return all disorders with a non-null name, including duplicates."""
    named_disorders = disorders.filter(F.col("name").isNotNull())
    return named_disorders.select(*_READING_ORDER, "disorder_id", "name")


def deduplicate_names(disorders: DataFrame) -> DataFrame:
    """Deduplicate by exact name, keeping the file and position of the first occurrence."""
    return first_per_key(
        vocabulary(disorders).drop("disorder_id"), ["name"], _READING_ORDER
    )


def term_list(disorders: DataFrame) -> DataFrame:
    """Return the distinct names as search terms, numbered in file and position order."""
    numbered, _ = add_global_row_number(
        deduplicate_names(disorders), _READING_ORDER, "term_no"
    )
    return numbered.select("term_no", name_to_term(F.col("name")).alias("rare_disease"))


def get_disorder_terms(disorders: DataFrame) -> DataFrame:
    """Return the distinct `(disorder_id, term)` pairs. `disorder_id` may be null."""
    term = name_to_term(F.col("name")).alias("term")
    return vocabulary(disorders).select("disorder_id", term).distinct()


def get_latest_release_dates(files: DataFrame) -> list:
    """Return the dates of up to two latest releases, newest first."""
    dates = files.select("released").distinct().orderBy(F.desc("released")).limit(2)
    return [row["released"] for row in dates.collect()]


def diff_releases(disorders: DataFrame, new_release) -> DataFrame:
    """Return disorders added, removed or renamed between two releases, with `needs_search`."""
    old_name = F.col("old_name")
    new_name = F.col("new_name")
    is_new = F.col("released") == F.lit(new_release)
    occurrence = F.struct(*_READING_ORDER, "name")
    names = materialize(
        disorders.dropna(subset=["disorder_id", "name"])
        .groupBy("disorder_id")
        .agg(
            F.min(F.when(~is_new, occurrence))["name"].alias("old_name"),
            F.min(F.when(is_new, occurrence))["name"].alias("new_name"),
        )
    )
    searched_terms = names.select(
        name_to_term(old_name).alias("term"), F.lit(True).alias("searched")
    )
    # Removed disorders join on their old, already searched term, which avoids null-key skew.
    changed = names.filter(~old_name.eqNullSafe(new_name)).withColumn(
        "term", name_to_term(F.coalesce(new_name, old_name))
    )
    change_type = F.when(old_name.isNull(), "added").when(new_name.isNull(), "removed")
    return lookup_join(changed, searched_terms.distinct(), ["term"], "left").select(
        "disorder_id",
        change_type.otherwise("renamed").alias("change"),
        old_name,
        new_name,
        F.col("searched").isNull().alias("needs_search"),
    )


def find_ancestors(disorders: DataFrame) -> DataFrame:
    """Return each disorder's ancestors across all files, with the shortest distance to each."""
    paths = compute_shortest_paths(disorders.select("disorder_id", "parent_id"))
    return paths.toDF("disorder_id", "ancestor_id", "distance")


def rollup(disorders: DataFrame, articles: DataFrame) -> DataFrame:
    """Count descendants, direct articles and articles including subtypes per named disorder."""
    disorders = materialize(disorders)
    terms = get_disorder_terms(disorders).filter(F.col("disorder_id").isNotNull())
    ancestors = find_ancestors(disorders).drop("distance")
    hits = materialize(find_articles(terms, articles))
    direct_hits = materialize(
        lookup_join(hits, terms, ["term"]).select("disorder_id", "pmid").distinct()
    )
    descendant_hits = lookup_join(direct_hits, ancestors, ["disorder_id"]).select(
        "ancestor_id", "pmid", F.lit(False)
    )
    article_counts = (
        direct_hits.withColumn("is_own", F.lit(True))
        .union(descendant_hits)
        .groupBy("disorder_id", "pmid")
        .agg(F.bool_or("is_own").alias("is_own"))
        .groupBy("disorder_id")
        .agg(F.count_if("is_own").alias("n_own"), F.count("*").alias("n_total"))
    )
    descendant_counts = ancestors.groupBy(
        F.col("ancestor_id").alias("disorder_id")
    ).agg(F.count("*").alias("n_descendants"))
    return (
        terms.select("disorder_id")
        .distinct()
        .join(descendant_counts, "disorder_id", "left")
        .join(article_counts, "disorder_id", "left")
        .fillna(0)
    )
