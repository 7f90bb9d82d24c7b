"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from litcurate.llm import queries, trigrams
from litcurate.llm.secret_scan import FORMAT_RULES, RULES, SecretRule, find_secrets
from litcurate.scratch import materialize
from tests.llm.corpora import documents, edge_case_rows, random_text, read_sample_rows
from tests.support import assert_same_rows, physical_plan, rows

# Reference versions of the basic rules, with minimum lengths checked after matching.
REFERENCE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "[0-9a-f]+", 16),
)
EXAMPLES = {
    "assign": "API_Key' = 'not.a.real-value",
    "access": "AKIA" + "EXAMPLE" * 2,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-made-up-for-tests",
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 20,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "url_password": "://nobody:nothing@",
}


def spans(text, rules=REFERENCE_RULES + FORMAT_RULES):
    matches = sorted(
        (match.start(), rule_idx, match.end())
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least
    )
    return [(rules[rule_idx].kind, start, end) for start, rule_idx, end in matches]


def assert_matches_full_scan(docs, records, **options):
    actual = [
        (row[0], list(map(tuple, row[1])))
        for row in find_secrets(docs, **options).collect()
    ]
    assert_same_rows(actual, [(doc_id, spans(text)) for doc_id, text, *_ in records])


def test_query_matches_full_scan(spark, sample_tables):
    def build_expected_row(doc_id, text, *_):
        def format_spans(matches):
            return ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)

        counts = (len(spans(text, [rule])) for rule in REFERENCE_RULES)
        digest = hashlib.sha256(
            format_spans(spans(text, REFERENCE_RULES)).encode()
        ).hexdigest()
        return doc_id, *counts, digest, format_spans(spans(text))

    result_df = queries.secret_spans(spark, sample_tables)
    assert_same_rows(
        result_df.collect(),
        [build_expected_row(*row) for row in read_sample_rows(sample_tables)],
    )
    assert not re.search("Python|Arrow", physical_plan(result_df))


def test_near_misses_and_adjacent_secrets_match_full_scan(large_scale):
    rng = random.Random(0)
    secrets = list(EXAMPLES.values())
    fillers = [" ", "\n", "é\U0001f600", "token=", "to\N{KELVIN SIGN}en=", "x" * 4090]
    parts = (
        secrets
        + [secret[:-1] for secret in secrets]
        + [secret.swapcase() for secret in secrets]
    )
    texts = ["".join(rng.choices(parts + fillers * 4, k=n % 7)) for n in range(400)]
    records = [
        (7 * n - 999, text) for n, text in enumerate([*texts, " ".join(secrets * 1500)])
    ]
    records += [(None, secrets[0]), (5, secrets[1]), (5, secrets[3])]
    assert {kind for _, text in records for kind, *_ in spans(text)} == EXAMPLES.keys()
    assert_matches_full_scan(documents(large_scale, records), records)


def test_materialized_index_prunes_candidates(spark):
    records = [
        (n, random_text(n, 40) + " Password=" * (n % 50 == 0)) for n in range(200)
    ]
    index = materialize(trigrams.build_index(documents(spark, records)))
    candidates_df = trigrams.find_candidates(
        index, {"rule": trigrams.build_trigram_query("pass(word|wd) ?=")}
    )
    assert rows(candidates_df) == [(n, ["rule"]) for n in range(0, 200, 50)]
    assert_matches_full_scan(documents(spark, records), records, index=index)


def test_rules_without_required_trigrams_fall_back_to_full_scan(spark):
    unindexed_rules = [
        r
        for r in RULES
        if trigrams.build_trigram_query(r.pattern) == trigrams.MATCH_ALL
    ]
    assert [rule.kind for rule in unindexed_rules] == ["hex"]
    java_only_rule = SecretRule("capitals", r"\p{Lu}{3}")
    result_df = find_secrets(
        documents(spark, [(1, "ÉÈÊ" + "f" * 16)]), [*unindexed_rules, java_only_rule]
    )
    assert list(map(tuple, result_df.first().spans)) == [
        ("capitals", 0, 3),
        ("hex", 3, 19),
    ]


def test_trigram_query_is_in_disjunctive_normal_form():
    query = trigrams.build_trigram_query(r"(Abcd|xyz)\d+end(ing)*")
    assert query == {frozenset({"abc", "bcd", "end"}), frozenset({"xyz", "end"})}


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        "ab?c(de|f*)ghi",
        "(abc)+d[ef]{2}|xé[yz]w",
        "a(bc|d.e)fg",
    ],
)
@settings(max_examples=20, deadline=None, database=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    normalized = re.sub(r"[^\x00-\x7f]", "?", match).lower()
    assert any(
        all(t in normalized for t in clause)
        for clause in trigrams.build_trigram_query(pattern)
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_matches_full_scan(odd_docs, edge_case_rows())
    assert find_secrets(no_docs).isEmpty()
