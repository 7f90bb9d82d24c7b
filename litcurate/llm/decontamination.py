"""Detect benchmark contamination in training texts with spaced seeds, using only DataFrame operations.

A text overlaps an item if at least 13 of 16 consecutive tokens match in an ungapped alignment. This
covers every shared 13-gram, as well as copies with substituted words. Shorter items are matched over
their full length, allowing two substitutions at 13 or more tokens and one at 10 or more.
An item of fewer than 8 tokens requires an exact, complete match. If its tokens also total fewer
than 20 characters, it is too common a phrase to count unless it is the entire text.

A seed is a hash of the tokens at the 1-positions of a mask. For any placement of the substitutions,
at least one mask avoids them all, so joining texts and items on seed has no false negatives. Each
hit carries its context tokens and is verified on those, so full texts are never shuffled. An item of
fewer than 8 tokens is hashed whole as one seed; such items require a second scan of the texts.

Items often share a phrase, such as the opening of a question. To limit join fan-out, a hit on such
a seed is compared only with the items with which it also shares one of their rarest tokens.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.llm.documents import ROW_KEY, select_id_and_text, with_row_key
from litcurate.llm.expressions import bitwise_or_all
from litcurate.operators.joins import lookup_join, prefilter
from litcurate.scratch import materialize, measure

WINDOW_SIZE = 16
SEED_MASKS = ("1110111", "110000010111")
# Maps the minimum item length in tokens to the number of substitutions allowed.
MAX_SUBSTITUTIONS = {16: 3, 13: 2, 10: 1, 8: 0}
# Shorter items match inside a longer text only if their tokens total at least this many characters.
MIN_DISTINCTIVE_CHARS = 20
# Seeds that occur in more benchmark passages than this get an extra token in their join key.
PASSAGES_PER_SEED = 8

# Unicode blocks of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF"  # Thai, Lao
    r"\u1000-\u109F\uA980-\uA9FF\uAA60-\uAADF"  # Myanmar, Javanese, Tai Viet
    r"\u1780-\u17FF\u1950-\u19DF\u1A20-\u1AAF\u1B00-\u1B7F"  # Khmer, other Tai scripts, Balinese
    r"\u3000-\u312F\u3190-\u31FF\uFF66-\uFF9F\x{1AFF0}-\x{1B16F}"  # Kana, Bopomofo
    r"\u3400-\uA4CF\uF900-\uFAFF\x{20000}-\x{3FFFF}"  # Han, Yi
)
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Listing ASCII first lets most characters skip the other character class checks.
_TOKEN_PATTERN = (
    rf"[[a-z0-9][{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{_WORD_CHARS}]\p{{M}}*"
)
# A window containing a seed starts at most this many tokens before it.
_LEFT_CONTEXT_SIZE = WINDOW_SIZE - min(map(len, SEED_MASKS))
_CONTEXT_SIZE = _LEFT_CONTEXT_SIZE + WINDOW_SIZE
_BLOCK_SIZE = 256


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)


def _explode_positions(tokenized: DataFrame, min_tokens: int) -> DataFrame:
    """Emit one row per position with at least `min_tokens` tokens remaining, with its `block`.

    Blocks overlap by the context size and keep rows small regardless of text length.
    """
    key_columns = [column for column in tokenized.columns if column != "tokens"]
    padding = F.array_repeat(F.lit(None).cast("string"), _LEFT_CONTEXT_SIZE)
    last_start = F.greatest(
        F.size("tokens") - (_LEFT_CONTEXT_SIZE + min_tokens), F.lit(0)
    )
    blocks = (
        tokenized.withColumn("tokens", F.concat(padding, "tokens"))
        .select(
            "*",
            F.explode(F.sequence(F.lit(0), last_start, F.lit(_BLOCK_SIZE))).alias(
                "first"
            ),
        )
        .select(
            *key_columns,
            "first",
            F.slice("tokens", F.col("first") + 1, _BLOCK_SIZE + _CONTEXT_SIZE).alias(
                "block"
            ),
            F.least(last_start - F.col("first"), F.lit(_BLOCK_SIZE - 1)).alias("last"),
        )
    )
    return blocks.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("at"))


def _build_spaced_seeds(tokenized: DataFrame) -> DataFrame:
    """Emit one row per mask and position, with its `seed` hash."""

    def hash_seed(mask: str) -> Column:
        offsets = [
            offset for offset, bit in enumerate(mask, _LEFT_CONTEXT_SIZE) if bit == "1"
        ]
        return F.xxhash64(
            F.lit(mask), *(F.get("block", F.col("at") + offset) for offset in offsets)
        )

    # Skip masks that extend past the end of the text.
    mask_end = F.array(*(F.lit(_LEFT_CONTEXT_SIZE + len(mask)) for mask in SEED_MASKS))[
        F.col("mask")
    ] + F.col("at")
    return (
        _explode_positions(tokenized, min(map(len, SEED_MASKS)))
        .select(
            "*",
            F.posexplode(F.array(*map(hash_seed, SEED_MASKS))).alias("mask", "seed"),
        )
        .filter(mask_end <= F.size("block"))
    )


def _build_exact_seeds(tokenized: DataFrame, lengths: list[int]) -> DataFrame:
    """Emit a `seed` for each n-gram of the given `lengths` that is distinctive or the whole text."""
    ngram = F.slice("block", F.col("at") + _LEFT_CONTEXT_SIZE + 1, "length")
    end = _LEFT_CONTEXT_SIZE + F.col("length")
    is_whole_text = (F.col("first") == 0) & (F.size("block") == end)
    return (
        _explode_positions(tokenized, min(lengths))
        .select("*", F.explode(F.lit(lengths)).alias("length"))
        .filter(F.col("at") + end <= F.size("block"))
        .filter(
            is_whole_text | (F.length(F.concat_ws("", ngram)) >= MIN_DISTINCTIVE_CHARS)
        )
        .withColumn("seed", F.xxhash64(ngram))
    )


def _slice_context(name: str) -> Column:
    return F.slice("block", F.col("at") + 1, _CONTEXT_SIZE).alias(name)


def _build_item_seeds(items: DataFrame, short_lengths: list[int]) -> DataFrame:
    length = F.size("tokens")
    max_substitutions = F.coalesce(
        *(
            F.when(length >= min_length, n)
            for min_length, n in MAX_SUBSTITUTIONS.items()
        )
    )
    items = items.withColumn(
        "needed", F.least(length, F.lit(WINDOW_SIZE)) - F.zeroifnull(max_substitutions)
    )
    columns = "seed", "item_id", "needed", _slice_context("expected")
    spaced_seeds = _build_spaced_seeds(
        items.filter(max_substitutions.isNotNull())
    ).select(*columns)
    if not short_lengths:
        return spaced_seeds
    exact_seeds = _build_exact_seeds(
        items.filter(max_substitutions.isNull()), short_lengths
    )
    return spaced_seeds.union(exact_seeds.filter("length = needed").select(*columns))


def _extend_seeds(seeds: DataFrame, context_column: str) -> DataFrame:
    """Emit one row per context token, with its offset (`place`) and extended seed (`longer`)."""
    tokens = seeds.select("*", F.posexplode(context_column).alias("place", "token"))
    extended_seed = F.xxhash64("seed", "place", "token")
    return (
        tokens.filter(F.col("token").isNotNull())
        .withColumn("longer", extended_seed)
        .drop("token")
    )


def _build_extended_seed_index(item_seeds: DataFrame) -> DataFrame:
    """Index each item passage by a few extended seeds, at least one of which any overlap shares.

    A window with at most n mismatches must match one of any n + 1 tokens. Tokens are ranked by how
    many passages of the same seed have them at that offset, so the shared phrase itself ranks last.
    """

    def select_window_seeds(start: Column) -> Column:
        window_tokens = F.filter(
            "ranked",
            lambda token: token["place"].between(start, start + WINDOW_SIZE - 1),
        )
        max_mismatches = F.size(window_tokens) - F.col("needed")
        return F.slice(
            window_tokens["longer"], 1, F.greatest(max_mismatches + 1, F.lit(0))
        )

    tokens = _extend_seeds(item_seeds, "expected")
    with_counts = lookup_join(tokens, tokens.groupBy("longer").count(), ["longer"])
    rarest_first = F.array_sort(F.collect_set(F.struct("count", "place", "longer")))
    index_keys = F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.lit(_LEFT_CONTEXT_SIZE)), select_window_seeds
            )
        )
    )
    passages = with_counts.groupBy(item_seeds.columns).agg(rarest_first.alias("ranked"))
    return passages.withColumn("longer", F.explode(index_keys)).drop("seed", "ranked")


def _join_item_passages(hits: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join hits to item passages on seed; for common seeds, skip passages that cannot overlap."""
    is_common = F.col("count") > PASSAGES_PER_SEED
    common_seeds, metrics = measure(
        item_seeds.groupBy("seed").count().filter(is_common).select("seed"),
        seeds=F.count("*"),
    )
    if not metrics["seeds"]:
        return lookup_join(hits, item_seeds, ["seed"])
    rare_hits, common_hits, rare_items, common_items = (
        lookup_join(side, common_seeds, ["seed"], how)
        for side in (hits, item_seeds)
        for how in ("left_anti", "left_semi")
    )
    extended_hits = _extend_seeds(common_hits, "seen").drop("place")
    common_pairs = lookup_join(
        extended_hits, _build_extended_seed_index(common_items), ["longer"], sparse=True
    )
    return lookup_join(rare_hits, rare_items, ["seed"]).unionByName(
        common_pairs.drop("longer")
    )


def _verify_matches(hits: DataFrame) -> DataFrame:
    """Return the position of every token that matches an item in a window with enough matches."""
    token_matches = [
        F.get("seen", offset) == F.get("expected", offset)
        for offset in range(_CONTEXT_SIZE)
    ]
    match_bits = reduce(
        add,
        (
            F.when(is_match, 1 << offset).otherwise(0)
            for offset, is_match in enumerate(token_matches)
        ),
    )
    windows = [
        F.col("bits").bitwiseAND(((1 << WINDOW_SIZE) - 1) << start)
        for start in range(_LEFT_CONTEXT_SIZE + 1)
    ]
    valid_windows = [
        F.when(F.bit_count(window) >= F.col("needed"), window).otherwise(0)
        for window in windows
    ]
    return (
        hits.withColumn("bits", match_bits)
        .groupBy(*ROW_KEY, "item_id", "start")
        .agg(F.bit_or(bitwise_or_all(valid_windows)).alias("bits"))
        .filter("bits != 0")
        .select(
            "*",
            F.explode(F.sequence(F.lit(0), F.lit(_CONTEXT_SIZE - 1))).alias("place"),
        )
        .filter(F.getbit("bits", F.col("place")) == 1)
        .select(*ROW_KEY, "item_id", (F.col("start") + F.col("place")).alias("token"))
    )


def _candidates(keyed_docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return candidate pairs to verify: a hit's context (`seen`) and an item's (`expected`)."""
    items = benchmark.select("item_id", _tokenize().alias("tokens"))
    lengths = items.select(F.size("tokens").alias("length")).distinct()
    is_short = F.col("length").between(1, min(MAX_SUBSTITUTIONS) - 1)
    short_lengths = sorted(length for (length,) in lengths.filter(is_short).collect())
    item_seeds = materialize(_build_item_seeds(items.distinct(), short_lengths))

    def find_hits(text_seeds: DataFrame) -> DataFrame:
        start = (F.col("first") + F.col("at") - _LEFT_CONTEXT_SIZE).alias("start")
        filtered_seeds = prefilter(text_seeds, item_seeds, "seed")
        return filtered_seeds.select(*ROW_KEY, "seed", start, _slice_context("seen"))

    texts = keyed_docs.select(*ROW_KEY, _tokenize().alias("tokens"))
    hits = find_hits(_build_spaced_seeds(texts))
    if short_lengths:
        hits = hits.union(find_hits(_build_exact_seeds(texts, short_lengths)))
    # Materialize the hits to keep verification out of the loop over all seeds, whose generated
    # code would otherwise be too large for the JVM to compile.
    return _join_item_passages(materialize(hits), item_seeds)


def _find_overlaps(keyed_docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per contaminated text."""
    matched_tokens = _verify_matches(_candidates(keyed_docs, benchmark))
    return matched_tokens.groupBy(*ROW_KEY).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.array_sort(F.collect_set("token")).alias("leaked_tokens"),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return `(doc_id, contaminated, item_ids, leaked_tokens)` per row, based only on its text.

    `benchmark` has `item_id` and `text`. Tokens are lowercased runs of letters and digits or, in
    scripts without spaces, single characters with their combining marks. `leaked_tokens` holds the
    zero-based positions of tokens that match an item. Texts and items without tokens never match.
    An item with a null id still counts as contamination but is omitted from `item_ids`.
    Empty input returns no rows. Texts are loaded whole, so task memory scales with the longest.
    """
    keyed_docs = with_row_key(select_id_and_text(docs))
    joined = lookup_join(
        keyed_docs.drop("text"), _find_overlaps(keyed_docs, benchmark), ROW_KEY, "left"
    )
    return joined.select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("item_ids", "leaked_tokens")
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, unchanged."""
    contaminated_keys = _find_overlaps(
        with_row_key(select_id_and_text(docs)), benchmark
    ).select(*ROW_KEY)
    rows = with_row_key(docs.select(F.struct("*").alias("row"), "doc_id", "text")).drop(
        "text"
    )
    return lookup_join(
        rows, contaminated_keys, ROW_KEY, "left_anti", sparse=True
    ).select("row.*")
