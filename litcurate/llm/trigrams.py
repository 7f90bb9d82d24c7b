"""A trigram index that finds candidate texts for a regular expression, using DataFrame operations.

A query is an OR of ANDs of trigrams. It is derived from the pattern alone, and every matching text
satisfies it. Texts and patterns are normalized the same way (lowercased, with one placeholder for
all non-ASCII characters), so one index serves both case-sensitive and case-insensitive patterns.
"""

import json
from collections.abc import Iterable, Mapping
from itertools import product
from re import _constants as codes
from re import _parser as pattern_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset({frozenset()})

_NON_ASCII_PLACEHOLDER = "?"
# Limits on the exact strings tracked per subpattern and on the alternatives per query. Exceeding
# either one drops conditions, which can add false positives but never loses a match.
_MAX_EXACT_STRINGS = 8
_MAX_ALTERNATIVES = 64
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (codes.AT, codes.ASSERT, codes.ASSERT_NOT)
_BLOCK_BITS = 6
_CHUNK_BYTES = 4096


def _normalize_char(code_point: int) -> str:
    return chr(code_point).lower() if code_point < 128 else _NON_ASCII_PLACEHOLDER


def _simplify_alternatives(alternatives: Iterable[frozenset[str]]) -> TrigramQuery:
    """Drop redundant alternatives, i.e. those that are strict supersets of another."""
    alternatives = set(alternatives)
    return frozenset(
        alt for alt in alternatives if not any(other < alt for other in alternatives)
    )


def _and_queries(first: TrigramQuery, second: TrigramQuery) -> TrigramQuery:
    if len(first) * len(second) > _MAX_ALTERNATIVES and MATCH_ALL not in (
        first,
        second,
    ):
        return min(first, second, key=len)
    return _simplify_alternatives(
        left | right for left, right in product(first, second)
    )


def _query_from_strings(strings: set[str]) -> TrigramQuery:
    return _simplify_alternatives(
        frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings
    )


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    return known if isinstance(known, frozenset) else _query_from_strings(known)


def _analyse_node(opcode: object, argument: object) -> set[str] | TrigramQuery:
    """Return the exact strings a regex node matches if they are few, or else a query it implies."""
    if opcode is codes.LITERAL:
        return {_normalize_char(argument)}
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}
    if opcode is codes.IN and all(kind is codes.LITERAL for kind, _ in argument):
        chars = {_normalize_char(code_point) for _, code_point in argument}
        return chars if len(chars) <= _MAX_EXACT_STRINGS else MATCH_ALL
    if opcode is codes.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is codes.BRANCH:
        branches = [_analyse_sequence(branch) for branch in argument[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _simplify_alternatives(frozenset().union(*map(_as_query, branches)))
    if opcode in _REPEAT_OPCODES:
        min_repeats = argument[0]
        max_repeats = argument[1]
        body = _analyse_sequence(argument[2])
        if max_repeats == 1 and isinstance(body, set):
            return body if min_repeats else body | {""}
        return _as_query(body) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyse_sequence(
    nodes: Iterable[tuple[object, object]],
) -> set[str] | TrigramQuery:
    """Analyse consecutive nodes, concatenating their exact strings while within the limit."""
    exact_strings, query = {""}, None
    for node in nodes:
        node_result = _analyse_node(*node)
        if (
            isinstance(node_result, set)
            and len(exact_strings) * len(node_result) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix
                for prefix, suffix in product(exact_strings, node_result)
            }
            continue
        query = _and_queries(query or MATCH_ALL, _query_from_strings(exact_strings))
        if isinstance(node_result, set):
            exact_strings = node_result
        else:
            exact_strings, query = {""}, _and_queries(query, node_result)
    return (
        exact_strings
        if query is None
        else _and_queries(query, _query_from_strings(exact_strings))
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query for a pattern in the regex syntax common to Java and Python.
    Return `MATCH_ALL` if no trigram is required or the pattern uses Java-only syntax.
    """
    try:
        return _as_query(
            _analyse_sequence(pattern_parser.parse(pattern, codes.SRE_FLAG_ASCII))
        )
    except (codes.error, ValueError):
        return MATCH_ALL


def _explode_start_positions(column: str, step: int) -> Column:
    return F.explode(
        F.sequence(F.lit(1), F.greatest(F.length(column) - 2, F.lit(1)), F.lit(step))
    )


def build_index(texts: DataFrame) -> DataFrame:
    """Build `(trigram, block, members)` postings from `(doc_id, text)`; a null id is treated as 0.

    `members` is a bitmap over a block's 64 consecutive ids, so a trigram found in every text has
    one key per block. Persist the index to run many patterns against one corpus. If it is queried
    directly, Spark pushes the trigram filter below the shuffle.
    """
    normalized = F.lower(
        F.regexp_replace("text", r"[^\x00-\x7F]", _NON_ASCII_PLACEHOLDER)
    ).cast("binary")
    chunks = (
        texts.select(F.zeroifnull("doc_id").alias("id"), normalized.alias("text"))
        .select("*", _explode_start_positions("text", _CHUNK_BYTES).alias("at"))
        .select(
            "id",
            F.substring("text", F.col("at"), F.lit(_CHUNK_BYTES + 2)).alias("chunk"),
        )
    )
    trigram = (
        F.substring("chunk", F.col("at"), F.lit(3)).cast("string").alias("trigram")
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("id", 1 << _BLOCK_BITS)
    )
    return (
        chunks.select("*", _explode_start_positions("chunk", 1).alias("at"))
        .select("id", trigram)
        .groupBy("trigram", F.shiftright("id", _BLOCK_BITS).alias("block"))
        .agg(F.bit_or(bit).alias("members"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return `(doc_id, queries)` for each text that satisfies at least one of the named queries."""
    conditions = [
        {
            "trigram": trigram,
            "query": name,
            "alternative": alternative_id,
            "needed": len(alternative),
        }
        for name, query in queries.items()
        for alternative_id, alternative in enumerate(query)
        for trigram in alternative
    ]
    # Safe to broadcast: the number of conditions depends on the patterns, not on the corpus size.
    schema = (
        "array<struct<trigram: string, query: string, alternative: int, needed: int>>"
    )
    conditions_df = index.sparkSession.tvf.inline(
        F.from_json(F.lit(json.dumps(conditions)), schema)
    )
    intersections = (
        index.filter(
            F.col("trigram").isin(sorted({row["trigram"] for row in conditions}))
        )
        .join(F.broadcast(conditions_df), "trigram")
        .groupBy("block", "query", "alternative", "needed")
        .agg(F.bit_and("members").alias("members"), F.count("*").alias("present"))
        .filter("present = needed AND members != 0")
    )
    doc_id = F.shiftleft("block", _BLOCK_BITS) + F.col("member")
    return (
        intersections.withColumn(
            "member", F.explode(F.lit(list(range(1 << _BLOCK_BITS))))
        )
        .filter(F.getbit("members", F.col("member")) == 1)
        .groupBy(doc_id.alias("doc_id"))
        .agg(F.collect_set("query").alias("queries"))
    )
