"""Scan texts for credentials using a trigram index and only DataFrame operations.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the posting lists yields the
candidate texts, and the regex is run only on those. A rule with no required trigram falls back to a
full scan.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.llm.documents import select_id_and_text
from litcurate.llm.expressions import let, running_totals
from litcurate.llm.trigrams import (
    MATCH_ALL,
    build_index,
    find_candidates,
    build_trigram_query,
)
from litcurate.operators.joins import lookup_join


class SecretRule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of `pattern` whose capture
    `group` has at least `least` characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        least=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _find_rule_spans(rule: SecretRule, rule_id: int) -> Column:
    """Return the rule's match spans in `text`, using a running sum of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_spans(match_lengths: Column) -> Column:
        gaps = F.slice(
            get_lengths(F.split("text", pattern, -1)), 1, F.size(match_lengths)
        )
        ends = let(
            F.zip_with(gaps, match_lengths, lambda gap, size: gap + size),
            running_totals,
        )
        spans = F.zip_with(
            ends,
            match_lengths,
            lambda end, size: F.struct(
                (end - size).alias("start"),
                F.lit(rule_id).alias("rule"),
                end.alias("end"),
            ),
        )
        if rule.least:
            group_lengths = get_lengths(
                F.regexp_extract_all("text", pattern, rule.group)
            )
            spans = F.zip_with(
                spans,
                group_lengths,
                lambda span, size: F.when(size >= rule.least, span),
            )
        return F.when(F.size(match_lengths) > 0, F.array_compact(spans))

    return let(get_lengths(F.regexp_extract_all("text", pattern, 0)), build_spans)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `(doc_id, spans)` per row, with `(kind, start, end)` spans sorted by start, then rule.

    Each span covers a full match, with zero-based, end-exclusive code point offsets. Spans of
    different kinds may overlap. `index` is an optional precomputed `trigrams.build_index` result
    for the same texts. Null text has no spans. Each row is matched against its own text, even if
    its id is null or duplicated. Empty input returns no rows. Texts are loaded whole, so task
    memory scales with the longest text.
    """
    texts = select_id_and_text(docs)
    queries = {
        str(rule_id): build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    candidates = find_candidates(
        build_index(texts) if index is None else index, indexed_queries
    )
    keyed_texts = texts.withColumn("id", F.zeroifnull("doc_id"))
    texts_with_rules = lookup_join(
        keyed_texts, candidates.toDF("id", "rules"), ["id"], "left", sparse=True
    )
    rule_spans = [
        (
            F.when(
                F.array_contains("rules", str(rule_id)), _find_rule_spans(rule, rule_id)
            )
            if str(rule_id) in indexed_queries
            else _find_rule_spans(rule, rule_id)
        )
        for rule_id, rule in enumerate(rules)
    ]
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans)))),
        lambda span: F.struct(
            kinds[span["rule"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end"))
        ),
    )
    # The explode stops Spark from re-evaluating the regexes at each downstream use of `spans`.
    return texts_with_rules.select("doc_id", F.explode(F.array(spans)).alias("spans"))
