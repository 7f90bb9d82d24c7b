import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from litcurate.llm import exact_duplicates, queries, queries_sql
from litcurate.llm.__main__ import main
from litcurate.llm.documents import filter_kept_documents
from litcurate.llm.exact_duplicates import find_exact_duplicates
from litcurate.sinks.tables import load_table
from tests.llm.corpora import documents, edge_case_rows, sql_rows
from tests.support import assert_same_rows, physical_plan, rows


def brute_force(records):
    groups = defaultdict(list)
    for doc_id, text, *_ in records:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    for members in groups.values():
        candidates = [
            (-length, doc_id) for doc_id, length in members if doc_id is not None
        ]
        keep_id = min(candidates, default=(0, None))[1]
        for doc_id, _ in members:
            yield doc_id, keep_id, len(
                members
            ), doc_id is not None and doc_id == keep_id


def make_whitespace_variants(count):
    """Build rows with randomly varied whitespace, a third of which share one hot key."""
    rng = random.Random(0)
    base_texts = [
        "hot" if n % 3 == 0 else f"text{rng.randrange(200)}" for n in range(count)
    ]
    return [
        (n, rng.choice(["", " ", "\r\n", "\xa0"]).join(text))
        for n, text in enumerate(base_texts)
    ]


def test_query_and_cli_match_reference_sql(spark, sample_tables, tmp_path):
    expected = sql_rows(sample_tables, queries_sql.EXACT_COPIES)
    assert rows(queries.exact_copies(spark, sample_tables)) == expected
    main(["exact_copies", sample_tables, str(tmp_path)])
    assert rows(load_table(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("fan_in", [2, 3, 64])
def test_groups_are_independent_of_merge_fan_in(large_scale, fan_in):
    records = make_whitespace_variants(900)
    result_df = find_exact_duplicates(
        documents(large_scale, records).repartition(11), fan_in
    )
    assert_same_rows(result_df.drop("digest").collect(), brute_force(records))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    records = make_whitespace_variants(300)
    result_df = find_exact_duplicates(
        documents(spark, records), 2, lambda text: F.left(text, F.lit(1))
    )
    assert_same_rows(result_df.drop("digest").collect(), brute_force(records))


def test_fingerprint_merge_shuffles_once_per_level_without_python_udf(spark):
    docs = documents(spark, make_whitespace_variants(30))
    fingerprints = exact_duplicates._compute_fingerprints(
        docs, exact_duplicates._sha256
    )
    plan = physical_plan(exact_duplicates.merge_runs(fingerprints, fan_in=2))
    assert plan.count("Exchange") == 3 and not re.search("Python|Arrow", plan)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs).drop("digest").collect(),
        brute_force(edge_case_rows()),
    )
    assert find_exact_duplicates(no_docs).isEmpty()


def test_keeps_one_unmodified_row_per_group(odd_docs):
    deduped_df = filter_kept_documents(odd_docs, find_exact_duplicates(odd_docs))
    assert (
        deduped_df.dtypes == odd_docs.dtypes
        and deduped_df.exceptAll(odd_docs).isEmpty()
    )
    assert [n for (n,) in rows(deduped_df, "doc_id")] == [
        -(2**63),
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        2**63 - 1,
    ]
