"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest

from litcurate.operators import catalog, corpus, merge
from litcurate.operators.search import TermMatcher
from litcurate.queries import all_queries
from litcurate.sources.tables import read_table
from tests.support import physical_plan


def find_shuffle_keys(plan):
    return re.findall(r"Exchange (?:hash|range|RoundRobin)[pP]artitioning\((\w+)", plan)


def test_hot_pmid_is_reduced_before_shuffle(spark, sample_tables):
    lines = read_table(spark, sample_tables, "manifest_rows")
    plan = physical_plan(
        catalog.build_live_catalog(lines).select("pmid", "article_path")
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "citation" not in plan


def test_catalog_outer_join_adds_no_shuffle(large_scale, sample_tables):
    entries = catalog.build_live_catalog(
        read_table(large_scale, sample_tables, "manifest_rows")
    )
    provenance = merge.aggregate_provenance(
        read_table(large_scale, sample_tables, "hit_rows")
    )
    assert (
        find_shuffle_keys(physical_plan(merge.outer_join_catalog(entries, provenance)))
        == ["pmid"] * 3
    )


def test_search_and_indexing_tokenize_once_without_shuffle(spark, sample_tables):
    articles = corpus.tokenize_articles(read_table(spark, sample_tables, "abstracts"))
    matcher = TermMatcher(read_table(spark, sample_tables, "query_terms"))
    for result in (
        matcher.match(articles).select("term", "pmid"),
        corpus.postings(articles),
    ):
        plan = physical_plan(result)
        assert find_shuffle_keys(plan) == [] and plan.count("regexp_replace") == 1


def test_article_is_not_copied_per_exploded_token(spark, sample_tables):
    plan = physical_plan(all_queries()["search_alternatives"](spark, sample_tables))
    join_stage = re.search(r"\*\((\d+)\) BroadcastHashJoin \[token", plan)[1]
    assert re.search(rf"\*\({join_stage}\) Generate explode\(.*array_distinct", plan)


@pytest.mark.parametrize(
    "name",
    [
        "sync_plan",
        "all_manifest_lines",
        "count_hits",
        "license_breakdown",
        "approx_common_tokens",
    ],
)
def test_plan_has_no_python_udfs_or_non_equi_joins(spark, odd_tables, name):
    plan = physical_plan(all_queries()[name](spark, odd_tables))
    assert not re.search("Python|MapInArrow|NestedLoop|Cartesian", plan)


def test_mirror_inventory_prunes_content_column(spark, sample_tables):
    plan = physical_plan(all_queries()["landed_packages"](spark, sample_tables))
    assert "ReadSchema: struct<file_path:string>" in plan
