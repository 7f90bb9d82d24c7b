import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from litcurate.llm import decontamination, queries
from litcurate.llm.decontamination import drop_contaminated, find_contamination
from litcurate.llm.documents import SCHEMAS, select_id_and_text, with_row_key
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, make_df, physical_plan, rows


def tokens(text):
    unspaced_char = r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}]\p{M}*"
    spaced_text = regex.sub(unspaced_char, r" \g<0> ", (text or "").lower())
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced_text)


def brute_force(records, benchmark):
    """Find contamination by aligning each item and document at every offset with a token match."""
    items = [(item_id, tokens(text)) for item_id, text in benchmark]
    token_index = defaultdict(list)
    for item_idx, (_, item) in enumerate(items):
        for item_pos, token in enumerate(item):
            token_index[token].append((item_idx, item_pos))
    for doc_id, text, *_ in records:
        alignments = defaultdict(list)
        matched_ids = set()
        leaked_positions = set()
        for doc_pos, token in enumerate(tokens(text)):
            for item_idx, item_pos in token_index[token]:
                alignments[item_idx, doc_pos - item_pos].append(doc_pos)
        for (item_idx, _), positions in alignments.items():
            length = len(items[item_idx][1])
            is_common = length < 8 and len("".join(items[item_idx][1])) < 20
            if is_common and items[item_idx][1] != tokens(text):
                continue
            min_matches = min(length, 16) - min(3, max(length - 7, 0) // 3)
            for start in range(len(positions) - min_matches + 1):
                if positions[start + min_matches - 1] - positions[start] < 16:
                    matched_ids.add(items[item_idx][0])
                    leaked_positions.update(positions[start : start + min_matches])
        yield doc_id, bool(matched_ids), sorted(matched_ids - {None}), sorted(
            leaked_positions
        )


def make_benchmark_df(spark, items):
    return make_df(spark, SCHEMAS["benchmark"], items)


@pytest.mark.parametrize(
    ("length", "substitutions"), decontamination.MAX_SUBSTITUTIONS.items()
)
def test_seed_masks_cover_all_substitution_patterns(length, substitutions):
    any_mask = "|".join(mask.replace("0", ".") for mask in decontamination.SEED_MASKS)
    for substituted in combinations(range(length), substitutions):
        assert re.search(
            any_mask, "".join("10"[pos in substituted] for pos in range(length))
        )


def test_query_matches_brute_force(spark, sample_tables):
    reference = brute_force(
        read_sample_rows(sample_tables), read_sample_rows(sample_tables, "benchmark")
    )
    actual = queries.benchmark_overlaps(spark, sample_tables).collect()
    expected = [
        (*row[:2], len(row[3]), ",".join(map(str, row[2]))) for row in reference
    ]
    assert_same_rows(actual, expected)
    assert 0 < sum(row.contaminated for row in actual) < len(actual) / 10


def test_edited_and_partial_items_match_brute_force(large_scale):
    rng = random.Random(0)
    items = [(n, random_text(f"item {n}", n)) for n in range(5, 45)]
    records = []
    for doc_id in range(400):
        passage = rng.choice(items)[1].upper().split()[rng.choice([0, 0, 1, 9]) :]
        for pos in rng.sample(
            range(len(passage)), len(passage) * rng.randrange(5) // 12
        ):
            passage[pos] = "swapped"
        prefix, suffix = (
            words(doc_id + n, rng.choice([0, 3, 245, 500])) for n in (0.1, 0.2)
        )
        records.append((doc_id, ", ".join(prefix + passage + suffix)))
    result_df = find_contamination(
        documents(large_scale, records), make_benchmark_df(large_scale, items)
    )
    expected = list(brute_force(records, items))
    assert_same_rows(result_df.collect(), expected)
    assert 100 < sum(row[1] for row in expected) < 350


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_items_with_shared_phrase_match_brute_force(request, session):
    session = request.getfixturevalue(session)
    rng = random.Random(1)
    items = []
    records = []
    for n in range(90):
        phrase = words(f"phrase {n % 3}", (7, 12, 14)[n % 3])
        prefix, suffix = (
            words(n + offset, rng.choice([0, 0, 1, 3, 12])) for offset in (0.3, 0.4)
        )
        items.append((n, " ".join(prefix + phrase + suffix)))
    items += [(n or None, random_text("short", 6)) for n in range(12)]
    for doc_id in range(300):
        passage = rng.choice(items)[1].split()
        for pos in rng.sample(range(len(passage)), rng.randrange(5)):
            passage[pos] = "swapped"
        records.append((doc_id, " ".join(words(doc_id, rng.choice([0, 20])) + passage)))
    result_df = find_contamination(
        documents(session, records), make_benchmark_df(session, items)
    )
    expected = list(brute_force(records, items))
    assert_same_rows(result_df.collect(), expected)
    assert 50 < sum(row[1] for row in expected) < 280


def test_shared_prefix_does_not_cause_join_explosion(spark):
    prefix = random_text("opening", 12)
    items = [(n, f"{prefix} a{n} b{n} c{n} d{n} e{n} f{n}") for n in range(1000)]
    records = [(n, f"{prefix} {random_text(n, 20)}") for n in range(1000)] + [
        (1000, items[7][1])
    ]
    docs = documents(spark, records)
    benchmark = make_benchmark_df(spark, items)
    assert (
        decontamination._candidates(
            with_row_key(select_id_and_text(docs)), benchmark
        ).count()
        < 100
    )
    contaminated_df = find_contamination(docs, benchmark).filter("contaminated")
    assert rows(contaminated_df, "doc_id", "item_ids") == [(1000, [7])]


def test_short_items_require_exact_full_match(spark):
    question = "Which enzyme unwinds bacterial DNA?"
    word = "Pseudohypoparathyroidism"
    items = [(1, question), (2, word), (3, "All of them")]
    cases = [
        (question, [1]),
        (f"{random_text(0, 254)} {question.upper()} {random_text(1, 9)}", [1]),
        (f"{random_text(2, 256)} {word}", [2]),
        ("all of them.", [3]),
        (question.replace("unwinds", "repairs"), []),
        (question.removesuffix("DNA?"), []),
        ("All of them agreed.", []),
        (f"{random_text(3, 256)} all of them", []),
    ]
    records = [(n, text) for n, (text, _) in enumerate(cases)]
    docs = documents(spark, records)
    benchmark = make_benchmark_df(spark, items)
    actual = sorted(find_contamination(docs, benchmark).collect())
    assert [row.item_ids for row in actual] == [item_ids for _, item_ids in cases]
    assert_same_rows(actual, brute_force(records, items))
    assert rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_detects_embedded_items_in_scripts_without_spaces(large_scale):
    # These questions are synthetic test data.
    chinese = "下列哪一种酶在细菌复制过程中负责解开双螺旋结构"
    japanese = "このデータから分かることはどれですか"
    thai = "เมืองหลวงของประเทศไทยชื่ออะไร"
    items = [(1, f"{chinese}？"), (2, japanese), (3, thai)]
    cases = [
        (f"请问DNA{chinese}呢", [1]),
        (chinese.replace("细菌", "病毒"), [1]),
        (f"さて{japanese}と聞いた", [2]),
        (f"ครูถามว่า{thai}ครับ", [3]),
        (f"{chinese[:6]}最常见", []),
    ]
    records = [(n, text) for n, (text, _) in enumerate(cases)]
    docs = documents(large_scale, records)
    benchmark = make_benchmark_df(large_scale, items)
    actual = sorted(find_contamination(docs, benchmark).collect())
    assert [row.item_ids for row in actual] == [item_ids for _, item_ids in cases]
    assert_same_rows(actual, brute_force(records, items))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    tail = " ".join(words("long", 120_000)[-20:])
    items = [
        (1, tail),
        (1, tail),
        (None, random_text("twice", 30)),
        (2, None),
        (3, ""),
        (4, "a"),
    ]
    items.append((5, random_text("nameless", 8)))
    benchmark = make_benchmark_df(spark, items)
    result_df = find_contamination(odd_docs, benchmark)
    assert_same_rows(result_df.collect(), brute_force(edge_case_rows(), items))
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.dtypes == odd_docs.dtypes and clean_df.exceptAll(odd_docs).isEmpty()
    assert rows(clean_df, "doc_id") == rows(
        result_df.filter("NOT contaminated"), "doc_id"
    )
    assert find_contamination(no_docs, benchmark).isEmpty()
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        edge_case_rows()
    )


def test_seed_plan_tokenizes_once_without_shuffle_or_python_udf(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    seeds = decontamination._build_spaced_seeds(
        docs.select(decontamination._tokenize().alias("tokens"))
    )
    plan = physical_plan(seeds.filter("seed = 0"))
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )
