"""Tests that sketches and samples stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

from litcurate.operators.hit_lists import sample_for_review
from litcurate.queries import hit_lists
from litcurate.sources.tables import read_table
from tests import brute_force
from tests.support import rows, read_table_rows


def test_approx_daily_distinct_counts_are_within_five_percent(in_every_setting):
    def check(session, data_dir):
        pmids_by_day = defaultdict(list)
        seen_pmids = set()
        for hit in read_table_rows(data_dir, "hit_rows"):
            if hit.pmid is not None:
                pmids_by_day[hit.fetched_at.date()].append(hit.pmid)
        estimates = rows(hit_lists.approx_matched_articles(session, data_dir))
        assert [row[:2] for row in estimates] == sorted(
            (day, len(pmids_by_day[day])) for day in pmids_by_day
        )
        for day, _, daily, cumulative in estimates:
            seen_pmids.update(pmids_by_day[day])
            for estimate, exact in [
                (daily, len(set(pmids_by_day[day]))),
                (cumulative, len(seen_pmids)),
            ]:
                assert abs(estimate - exact) <= max(2, 0.05 * exact)

    in_every_setting(check)


def test_approx_quantiles_are_within_rank_tolerance(in_every_setting):
    def check(session, data_dir):
        pmid_lists = brute_force.hit_lists(data_dir).values()
        values = {
            "articles_per_search": sorted(map(len, pmid_lists)),
            "searches_per_article": sorted(
                Counter(p for pmids in pmid_lists for p in pmids).values()
            ),
        }
        estimates = rows(hit_lists.approx_hit_quantiles(session, data_dir))
        assert len(estimates) == (10 if pmid_lists else 0)
        for measure, percentile, n_values, value in estimates:
            min_rank = bisect.bisect_left(values[measure], value) + 1
            max_rank = bisect.bisect_right(values[measure], value)
            tolerance = 0.005 * n_values + 1
            assert n_values == len(values[measure]) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= n_values * percentile / 100
                <= max_rank + tolerance
            )

    in_every_setting(check)


def test_sample_has_expected_size_and_is_unbiased(in_every_setting):
    def check(session, data_dir):
        pmid_lists = brute_force.hit_lists(data_dir)
        sample = rows(hit_lists.review_sample(session, data_dir))
        sample_sizes = Counter(name for name, *_ in set(sample))
        assert sample_sizes == {
            name: min(len(pmids), 10) for name, pmids in pmid_lists.items()
        }
        assert all(
            n == len(pmid_lists[name]) and w == n / sample_sizes[name]
            for name, _, n, w in sample
        )
        relative_ranks = [
            (sorted(pmid_lists[name]).index(pmid) + 0.5) / n
            for name, pmid, n, _ in sample
            if n > 10
        ]
        assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= 1.5 * math.sqrt(
            len(relative_ranks)
        )

    in_every_setting(check)


def test_sample_depends_on_seed_but_not_on_duplicates_or_partitioning(
    spark, sample_tables
):
    hits_df = read_table(spark, sample_tables, "hit_rows")
    sample = rows(sample_for_review(hits_df, seed=1))
    assert sample == rows(
        sample_for_review(hits_df.union(hits_df).repartition(5), seed=1)
    )
    assert sample != rows(sample_for_review(hits_df, seed=2))
