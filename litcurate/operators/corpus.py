"""Derive current articles, their tokens and their postings from the abstract feed."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcurate.functions.scripts import Romanizer
from litcurate.functions.text import (
    join_tokens,
    only_tokens,
    spaced_tokens,
    split_tokens,
)
from litcurate.operators.joins import lookup_join, split_by_key_filter
from litcurate.operators.ranking import last_per_key
from litcurate.sizing import is_single_split

TEXT_FIELDS = ("title", "abstract")
REVISION_KEY = ["pmid", "revision"]
POSTING_LIST_FIELDS = "token string, pmids array<long>, counts array<int>"
# Longer posting lists are split across rows, so row batches stay small even for frequent tokens.
POSTINGS_PER_LIST = 256


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return each article's highest revision regardless of arrival order, including deletions."""
    return last_per_key(feed, ["pmid"], ["revision"])


def get_latest_revisions_low_shuffle(feed: DataFrame) -> DataFrame:
    """Like `get_latest_revisions`, but skip the shuffle and sort for articles with one record.

    A first pass finds the duplicate pmids. The feed is read again, so it must be deterministic.
    A single-split feed is shuffled in full, which repartitions it for downstream stages.
    """
    if is_single_split(feed):
        return get_latest_revisions(feed)
    duplicate_pmids = feed.groupBy("pmid").count().filter("count > 1")
    duplicate_records, unique_records = split_by_key_filter(
        feed, duplicate_pmids, "pmid"
    )
    return unique_records.unionByName(get_latest_revisions(duplicate_records))


def drop_superseded_revisions(records: DataFrame) -> DataFrame:
    """Like `get_latest_revisions` for unique revision keys; only revised texts may be shuffled.

    One pass over the keys finds the superseded revisions, and key-only input needs no second pass.
    An archive adds at most one record per article per load, which bounds the window size. Records
    with a null pmid or revision are always kept.
    """
    max_revision = F.max("revision").over(Window.partitionBy("pmid"))
    is_superseded = F.col("pmid").isNotNull() & (F.col("revision") < max_revision)
    flagged = records.select(
        *REVISION_KEY, is_superseded.eqNullSafe(True).alias("revised")
    )
    if records.columns == REVISION_KEY:
        return flagged.filter("NOT revised").select(REVISION_KEY)
    superseded_keys = flagged.filter("revised").select(REVISION_KEY)
    return lookup_join(records, superseded_keys, REVISION_KEY, "left_anti", sparse=True)


def get_current_articles(feed: DataFrame) -> DataFrame:
    """Return the highest revision of each article, unless that revision is a deletion."""
    return get_latest_revisions(feed).filter(~F.col("deleted"))


def filter_articles(
    articles: DataFrame,
    language: str | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Filter articles by language (case-insensitive) and publication year range (inclusive)."""
    if language is not None:
        articles = articles.filter(F.lower("lang") == language.lower())
    if years is not None:
        articles = articles.filter(F.col("pub_year").between(*years))
    return articles


def tokenize_articles(
    articles: DataFrame, *extra_cols: str, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Tokenize articles for search, returning pmid, `extra_cols` and `words`.

    `words` holds the space-delimited tokens of the text fields, any of which may be null.
    """
    return articles.select(
        "pmid", *extra_cols, spaced_tokens(F.concat_ws(" ", *fields)).alias("words")
    )


def untokenized(articles: DataFrame) -> DataFrame:
    """Return pmid and the raw text fields as `words`, which is all `build_posting_lists` needs."""
    return articles.select("pmid", F.concat_ws(" ", *TEXT_FIELDS).alias("words"))


def tokenized_in_any_script(articles: DataFrame) -> DataFrame:
    """Transliterate articles to ASCII and tokenize them, after a scan to collect their letters."""
    texts = articles.select("pmid", F.concat_ws(" ", *TEXT_FIELDS).alias("text"))
    romanize = Romanizer(texts.select("text"))
    return tokenize_articles(
        texts.withColumn("text", romanize(F.col("text"))), fields=["text"]
    )


def with_token_array(articles: DataFrame) -> DataFrame:
    """Replace the `words` column of tokenized articles with a `tokens` array."""
    return articles.withColumn("tokens", split_tokens(F.col("words"))).drop("words")


def explode_distinct_tokens() -> Column:
    """Explode a tokenized article into one row per distinct `token`, or a null if it has none.

    `explode_outer` stops Spark from inferring a non-empty filter that tokenizes each text again.
    """
    return F.explode_outer(F.array_distinct(split_tokens(F.col("words")))).alias(
        "token"
    )


def postings(articles: DataFrame) -> DataFrame:
    """Return `(token, pmid, occurrences)` for tokenized articles.

    Occurrences are computed as run lengths in each article's sorted tokens, which avoids a shuffle.
    """
    sorted_tokens = F.col("ordered")
    starts = F.col("starts")
    run_starts = F.transform(
        sorted_tokens,
        lambda token, index: F.when(
            ~token.eqNullSafe(F.get(sorted_tokens, index - 1)), index
        ),
    )
    run_end = F.coalesce(F.get(starts, F.col("run") + 1), F.array_size(sorted_tokens))
    return (
        with_token_array(articles)
        .select("pmid", F.sort_array("tokens").alias("ordered"))
        .withColumn("starts", F.array_compact(run_starts))
        .select("*", F.posexplode_outer(starts).alias("run", "start"))
        .filter(F.col("start").isNotNull())
        .select(
            sorted_tokens[F.col("start")].alias("token"),
            "pmid",
            (run_end - F.col("start")).cast("long").alias("occurrences"),
        )
    )


def _invert_batch(articles: pa.RecordBatch) -> pa.RecordBatch:
    texts = pa.array(map(only_tokens, articles["words"].to_pylist()), pa.string())
    token_lists = pc.split_pattern(texts, " ")
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    pair_keys = codes * len(articles) + pc.list_parent_indices(token_lists).to_numpy()
    # Consecutive, leading or trailing spaces produce empty strings.
    is_token = codes != encoded.dictionary.index("").as_py()
    pair_keys, counts = np.unique(pair_keys[is_token], return_counts=True)
    token_ids, row_indices = np.divmod(pair_keys, len(articles))
    is_list_start = np.diff(token_ids, prepend=-1) != 0
    is_list_start[::POSTINGS_PER_LIST] = True
    starts = np.flatnonzero(is_list_start)
    offsets = pa.array(np.append(starts, len(pair_keys)), pa.int32())
    flat_arrays = articles["pmid"].take(row_indices), pa.array(counts, pa.int32())
    list_arrays = (pa.ListArray.from_arrays(offsets, values) for values in flat_arrays)
    return pa.record_batch(
        [encoded.dictionary.take(token_ids[starts]), *list_arrays],
        ["token", "pmids", "counts"],
    )


def build_posting_lists(articles: DataFrame) -> DataFrame:
    """Build posting lists: rows of a token, the `pmids` containing it and its occurrence `counts`.

    Each batch of articles is inverted within its partition, so there are far fewer rows to shuffle,
    sort and store than with `postings`. The articles may be tokenized or `untokenized`.
    """
    words = F.coalesce("words", F.lit("")).cast("binary").alias("words")
    texts = articles.select(F.col("pmid").cast("long"), words)
    return texts.mapInArrow(
        lambda batches: map(_invert_batch, batches), POSTING_LIST_FIELDS
    )


def explode_postings(stored_postings: DataFrame) -> DataFrame:
    """Explode rows that hold either a single `pmid` or a `pmids` list into one row per posting.

    The `counts` lists are read only if the input has an `occurrences` column to populate.
    """
    if "pmids" not in stored_postings.columns:
        return stored_postings
    entries = F.posexplode(F.coalesce("pmids", F.array("pmid"))).alias(
        "place", "holder"
    )
    exploded = stored_postings.select("*", entries).withColumn("pmid", F.col("holder"))
    if "occurrences" in stored_postings.columns:
        occurrences = F.coalesce(F.get("counts", "place"), "occurrences")
        exploded = exploded.withColumn("occurrences", occurrences)
    return exploded.drop("pmids", "counts", "place", "holder")


def _concat_tokens_by_pmid(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the tokens of consecutive rows with the same pmid, across batch boundaries."""
    carryover = pa.record_batch(
        {"pmid": pa.array([], pa.int64()), "tokens": pa.array([], pa.string())}
    )
    for batch in batches:
        pmids = pa.concat_arrays([carryover["pmid"], batch["pmid"]])
        tokens = pa.concat_arrays(
            [carryover["tokens"], batch["token"].cast(pa.string())]
        )
        keys = [
            pmids.fill_null(0).to_numpy(),
            pmids.is_null().to_numpy(zero_copy_only=False),
        ]
        starts = np.flatnonzero(np.append(True, np.diff(keys).any(axis=0)))
        offsets = pa.array(np.append(starts, len(pmids)), pa.int32())
        concatenated = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")
        articles = pa.record_batch({"pmid": pmids.take(starts), "tokens": concatenated})
        yield articles[:-1]
        carryover = articles[-1:]
    yield carryover


def rebuild_articles_from_postings(postings_df: DataFrame) -> DataFrame:
    """Rebuild tokenized articles from only the tokens in `postings_df`, in no particular order.

    An article's postings are scattered across the index. An aggregation would add a map-side sort
    before the shuffle, where very few rows can be combined.
    """
    partitioned = postings_df.select(F.col("pmid").cast("long"), "token").repartition(
        "pmid"
    )
    grouped = partitioned.sortWithinPartitions("pmid").mapInArrow(
        _concat_tokens_by_pmid, "pmid long, tokens string"
    )
    return grouped.select("pmid", join_tokens(F.col("tokens")).alias("words"))


def compute_document_frequencies(articles: DataFrame) -> DataFrame:
    """Count the tokenized articles that contain each `token`, as `frequency`."""
    tokens = articles.select(explode_distinct_tokens()).filter(
        F.col("token").isNotNull()
    )
    return tokens.groupBy("token").agg(F.count("*").alias("frequency"))


def find_common_tokens(articles: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Return the tokens found in at least `min_share` of the tokenized articles, with `frequency`."""
    n_articles = articles.agg(F.count("*")).scalar()
    return compute_document_frequencies(articles).filter(
        F.try_divide("frequency", n_articles) >= min_share
    )


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the `old` postings into the `new` ones."""
    before = F.col("old_occurrences")
    after = F.col("new_occurrences")
    change = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    joined = old.select(
        "token", "pmid", F.col("occurrences").alias("old_occurrences")
    ).join(
        new.select("token", "pmid", F.col("occurrences").alias("new_occurrences")),
        ["token", "pmid"],
        "full",
    )
    changed = joined.filter(~before.eqNullSafe(after))
    return changed.select("token", "pmid", change.alias("change"), before, after)
