"""DuckDB SQL equivalents of the queries in `catalog`."""


def package_date(manifest_expr: str) -> str:
    """Build SQL that parses the date from `manifest_expr`, a manifest name or path expression."""
    date_expr = f"string_split({manifest_expr}, '.')[-3]"
    return rf"""
        CASE WHEN regexp_full_match({date_expr}, '\d{{4}}-\d\d-\d\d') AND {date_expr} >= '0001'
        THEN try_cast({date_expr} AS DATE) END"""


HIT_PAIRS = "SELECT DISTINCT hit_file, pmid FROM hit_rows WHERE pmid IS NOT NULL"
CURRENT_ARTICLES = """
    SELECT * FROM abstracts
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY revision DESC) = 1 AND NOT deleted"""

_LATEST_FIRST_ORDER = (
    "contains(manifest_path, '.incr.') DESC, manifest_path DESC, line_no DESC"
)
_IS_LIVE = "retracted IS NOT DISTINCT FROM 'no'"
_COMMON_CTES = f"""
    WITH lines AS (
        SELECT *, {package_date("manifest_path")} AS package_date,
            split_part(manifest_path, 'xml/', 1) || 'xml/' || article_file AS article_path
        FROM manifest_rows
    ), winners AS (
        SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {_LATEST_FIRST_ORDER}) = 1
    ), entries AS (
        SELECT * FROM winners WHERE retracted = 'no'
    ), dated AS (
        SELECT * FROM lines WHERE pmid > 0 AND package_date IS NOT NULL
    ), daily AS (
        SELECT * FROM dated
        QUALIFY row_number() OVER (PARTITION BY pmid, package_date ORDER BY {_LATEST_FIRST_ORDER}) = 1
    ), found AS (
        SELECT pmid, string_agg(hit_file, '|' ORDER BY hit_file) AS queries
        FROM hit_rows WHERE pmid IS NOT NULL GROUP BY pmid
    ), pairs AS ({HIT_PAIRS})"""

MERGED = f"""{_COMMON_CTES}
    SELECT pmid, article_file, citation, accession_id, last_updated, license, retracted,
        manifest_path, article_path, queries
    FROM found LEFT JOIN entries USING (pmid)"""

LIVE_CATALOG = f"""{_COMMON_CTES}
    SELECT pmid, manifest_path, line_no, accession_id, article_file, license, article_path
    FROM entries"""

CATALOG_BY_DATE = f"""{_COMMON_CTES}
    SELECT pmid, package_date, manifest_path, line_no, accession_id, article_file, license,
        article_path
    FROM lines
    QUALIFY {_IS_LIVE} AND row_number() OVER (
        PARTITION BY pmid ORDER BY package_date DESC NULLS LAST, {_LATEST_FIRST_ORDER}) = 1"""

LATEST_LINES = (
    f"{_COMMON_CTES} SELECT pmid, manifest_path, line_no, retracted FROM winners"
)
UNRETRACTED_LINES = f"{_COMMON_CTES} SELECT pmid, manifest_path, line_no FROM entries"
ARTICLE_PATHS = (
    f"{_COMMON_CTES} SELECT pmid, manifest_path, line_no, article_path FROM lines"
)
PROVENANCE = f"{_COMMON_CTES} SELECT * FROM found"
EXPORTED_CATALOG = f"""{_COMMON_CTES}
    SELECT pmid, nullif(citation, '') AS citation, last_updated, article_path FROM entries"""

SHADOWED_ARTICLES = f"""{_COMMON_CTES}, texts AS (
        SELECT * FROM lines WHERE accession_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY accession_id ORDER BY {_LATEST_FIRST_ORDER}) = 1
    )
    SELECT t.accession_id, t.pmid, t.manifest_path, w.accession_id AS winner_accession_id,
        CASE WHEN coalesce(t.pmid, 0) = 0 THEN 'no_pmid' ELSE 'shared_pmid' END AS reason
    FROM texts t JOIN winners w ON t.pmid IS NOT DISTINCT FROM w.pmid
    WHERE t.retracted = 'no' AND t.accession_id IS DISTINCT FROM w.accession_id"""

CATALOG_AS_OF = f"""{_COMMON_CTES}
    SELECT pmid, package_date, manifest_path, article_file, license
    FROM dated WHERE package_date <= DATE '2025-01-10'
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY package_date DESC, {_LATEST_FIRST_ORDER}) = 1
        AND retracted = 'no'"""

ORDER_CONFLICTS = f"""{_COMMON_CTES}, ranked AS (
        SELECT *, {_IS_LIVE} AS live,
            row_number() OVER (PARTITION BY pmid ORDER BY {_LATEST_FIRST_ORDER}) AS by_path,
            row_number() OVER (PARTITION BY pmid ORDER BY package_date DESC, {_LATEST_FIRST_ORDER})
                AS by_date
        FROM dated
    )
    SELECT pmid, p.manifest_path AS path_winner, d.manifest_path AS date_winner,
        (d.package_date - p.package_date)::INT AS days_behind,
        p.live AS live_by_path, d.live AS live_by_date
    FROM ranked p JOIN ranked d USING (pmid)
    WHERE p.by_path = 1 AND d.by_date = 1 AND p.by_date > 1"""

VALIDITY_PERIODS = f"""{_COMMON_CTES}, changes AS (
        SELECT * FROM daily WINDOW w AS (PARTITION BY pmid ORDER BY package_date)
        QUALIFY row_number() OVER w = 1
            OR article_file IS DISTINCT FROM lag(article_file) OVER w
            OR license IS DISTINCT FROM lag(license) OVER w
            OR retracted IS DISTINCT FROM lag(retracted) OVER w
    )
    SELECT pmid, package_date AS valid_from, lead(package_date) OVER periods AS valid_to,
        (row_number() OVER periods)::INT AS version, article_file, license, retracted
    FROM changes WINDOW periods AS (PARTITION BY pmid ORDER BY package_date)"""

DAILY_CHANGES = f"""{_COMMON_CTES}, steps AS (
        SELECT package_date, {_IS_LIVE} AS live,
            lag({_IS_LIVE}) OVER (PARTITION BY pmid ORDER BY package_date) AS was_live
        FROM daily
    ), counted AS (
        SELECT package_date,
            count(*) FILTER (live AND was_live IS NULL) AS n_added,
            count(*) FILTER (live AND was_live) AS n_updated,
            count(*) FILTER (NOT live AND was_live) AS n_withdrawn,
            count(*) FILTER (live AND NOT was_live) AS n_restored
        FROM steps GROUP BY package_date
    )
    SELECT *,
        (sum(n_added + n_restored - n_withdrawn) OVER (ORDER BY package_date))::BIGINT AS n_live
    FROM counted"""

MERGE_STATS = f"""{_COMMON_CTES}
    SELECT 'catalog' AS dataset, count(*) AS n_rows, max(pmid) AS max_pmid FROM entries
    UNION ALL SELECT 'hits', count(*), max(pmid) FROM found
    UNION ALL SELECT 'merged', count(*), max(pmid) FROM found LEFT JOIN entries USING (pmid)"""

FULLTEXT_COVERAGE = f"""{_COMMON_CTES}
    SELECT hit_file, count(*) AS n_articles,
        count(*) FILTER ({_IS_LIVE}) AS n_live,
        count(manifest_path) FILTER (NOT {_IS_LIVE}) AS n_withheld,
        count(*) FILTER (manifest_path IS NULL) AS n_absent,
        n_live / n_articles AS live_share
    FROM pairs LEFT JOIN winners USING (pmid) GROUP BY hit_file"""

LICENSE_BREAKDOWN = f"""{_COMMON_CTES}, grouped AS (
        SELECT nullif(regexp_extract(manifest_path, '^/mirror/oa_([^/]+)/xml/', 1), '') AS grp,
            license, queries
        FROM entries LEFT JOIN found USING (pmid)
    )
    SELECT 'license' AS level, grp, license, count(*) AS n_articles, count(queries) AS n_matched
    FROM grouped GROUP BY grp, license
    UNION ALL SELECT 'group', grp, NULL, count(*), count(queries) FROM grouped GROUP BY grp
    UNION ALL SELECT 'all', NULL, NULL, count(*), count(queries) FROM grouped"""

NEWEST_HITS = f"""{_COMMON_CTES}
    SELECT hit_file, pmid,
        (row_number() OVER (
            PARTITION BY hit_file ORDER BY pub_year DESC NULLS LAST, pmid DESC
        ))::INT AS hit_rank,
        pub_year, article_path
    FROM pairs JOIN entries USING (pmid) LEFT JOIN ({CURRENT_ARTICLES}) USING (pmid)
    WHERE article_path IS NOT NULL QUALIFY hit_rank <= 20"""

EXPORT_REPORT = f"""{_COMMON_CTES}
    SELECT pmid, article_path, CASE WHEN content IS NULL THEN 'missing' ELSE 'copied' END AS status,
        octet_length(content) AS size_bytes, sha256(content) AS sha256
    FROM entries JOIN found USING (pmid) LEFT JOIN mirror_files ON file_path = article_path
    WHERE article_path IS NOT NULL"""
