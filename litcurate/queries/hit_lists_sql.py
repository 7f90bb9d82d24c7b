"""DuckDB SQL equivalents of the queries in `hit_lists`, using all-pairs list comparison."""

from litcurate.queries.catalog_sql import CURRENT_ARTICLES, HIT_PAIRS

_COMMON_CTES = f"""
    WITH RECURSIVE pairs AS (
        SELECT *, count(*) OVER (PARTITION BY hit_file) AS size FROM ({HIT_PAIRS})
    ), compared AS (
        SELECT a.hit_file AS file_a, b.hit_file AS file_b, count(*) AS n_shared,
            n_shared / (a.size + b.size - n_shared) AS jaccard,
            n_shared / least(a.size, b.size) AS containment
        FROM pairs a JOIN pairs b USING (pmid) GROUP BY a.hit_file, b.hit_file, a.size, b.size
    )"""

OVERLAPPING_LISTS = (
    f"{_COMMON_CTES} SELECT * FROM compared WHERE file_a < file_b AND n_shared >= 5"
)

SIMILAR_LISTS = f"""{_COMMON_CTES}
    SELECT file_a, file_b, jaccard AS approx_similarity
    FROM compared WHERE file_a < file_b AND jaccard >= 0.8"""

IDENTICAL_LISTS = f"""{_COMMON_CTES}
    SELECT file_a AS hit_file, min(file_b) AS representative, count(*) AS n_files,
        min(n_shared) AS n_articles
    FROM compared WHERE jaccard = 1 GROUP BY file_a HAVING count(*) > 1"""

LIST_CLUSTERS = f"""{_COMMON_CTES}, reach AS (
        SELECT DISTINCT hit_file, hit_file AS other FROM pairs
        UNION
        SELECT hit_file, file_b FROM reach JOIN compared ON other = file_a WHERE jaccard >= 0.5
    ), clusters AS (
        SELECT hit_file, min(other) AS cluster_file, count(*) AS n_files
        FROM reach GROUP BY hit_file
    )
    SELECT * FROM clusters JOIN (
        SELECT cluster_file, count(DISTINCT pmid) AS n_articles
        FROM clusters JOIN pairs USING (hit_file) GROUP BY cluster_file
    ) USING (cluster_file)"""

YEARLY_TREND = f"""
    WITH dated AS (
        SELECT pmid, pub_year, count(*) OVER (PARTITION BY pub_year) AS n_published
        FROM ({CURRENT_ARTICLES}) WHERE pub_year IS NOT NULL
    ), counted AS (
        SELECT hit_file, pub_year, n_published, count(*) AS n_articles
        FROM ({HIT_PAIRS}) JOIN dated USING (pmid) GROUP BY ALL
    )
    SELECT a.hit_file, a.pub_year, a.n_articles,
        (sum(a.n_articles) OVER (PARTITION BY a.hit_file ORDER BY a.pub_year))::BIGINT
            AS n_cumulative,
        coalesce(b.n_articles, 0) AS n_previous_year, a.n_articles / a.n_published AS share_of_year
    FROM counted a
    LEFT JOIN counted b ON a.hit_file = b.hit_file AND a.pub_year::BIGINT - 1 = b.pub_year"""

CITATION_DEGREES = """
    WITH links AS (SELECT DISTINCT * FROM citation_links WHERE citing_pmid <> cited_pmid)
    SELECT pmid, coalesce(n_out, 0) AS n_references, coalesce(n_in, 0) AS n_cited_by
    FROM (SELECT citing_pmid AS pmid, count(*) AS n_out FROM links GROUP BY ALL)
    FULL JOIN (SELECT cited_pmid AS pmid, count(*) AS n_in FROM links GROUP BY ALL) USING (pmid)"""
