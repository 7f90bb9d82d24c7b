"""DuckDB SQL for the queries in `search`. Joins use every token, with no anchor tokens."""

from litcurate.queries.catalog_sql import CURRENT_ARTICLES, HIT_PAIRS
from litcurate.queries.terms_sql import (
    DISTINCT_TERMS,
    HAS_KEYWORD,
    SEARCH_TEXT,
    ascii_fold_sql,
    slug,
)

_OR_GROUP_PATTERN = r"'\([^()\s\v]+ or [^()\s\v]+\)'"


def _words(folded_expr: str) -> str:
    return f"regexp_extract_all(lower({folded_expr}), '[a-z0-9]+')"


def _postings(
    articles_sql: str, text_expr: str = "concat_ws(' ', title, abstract)"
) -> str:
    return f"""
        SELECT token, pmid, count(*) AS occurrences
        FROM (SELECT pmid, unnest({_words(ascii_fold_sql(text_expr))}) AS token FROM ({articles_sql})) GROUP BY ALL"""


POSTINGS = _postings(CURRENT_ARTICLES)

_WHOLE_TERM_CLAUSES = "SELECT term, '' AS clause, text AS side FROM terms"
_OR_GROUP_CLAUSES = f"""
    SELECT term, '' AS clause, regexp_replace(text, {_OR_GROUP_PATTERN}, ' ', 'g') AS side FROM terms
    UNION
    SELECT term, clause, unnest(string_split(clause, ' or '))
    FROM (SELECT term, unnest(regexp_extract_all(text, {_OR_GROUP_PATTERN})) AS clause FROM terms)"""


def _build_search_ctes(
    clauses_sql: str = _OR_GROUP_CLAUSES, postings: str = POSTINGS
) -> str:
    """Build the shared search CTEs.

    `hits` holds the articles that contain all tokens of at least one alternative (`side`) of
    every clause in a term.
    """
    return f"""
    WITH postings AS ({postings}), terms AS (
        SELECT term, {SEARCH_TEXT} AS text, {slug("term")} || '.csv' AS hit_file,
            {HAS_KEYWORD} AS has_keyword
        FROM ({DISTINCT_TERMS})
    ), needs AS (
        SELECT *, count(*) OVER (PARTITION BY term, clause, side) AS n_tokens,
            count(DISTINCT clause) OVER (PARTITION BY term) AS n_clauses
        FROM (SELECT DISTINCT *, unnest({_words("side")}) AS token FROM ({clauses_sql}))
    ), met AS (
        SELECT term, pmid, clause, n_clauses FROM needs JOIN postings USING (token)
        GROUP BY term, pmid, clause, side, n_tokens, n_clauses HAVING count(*) = n_tokens
    ), hits AS (
        SELECT term, pmid FROM met
        GROUP BY term, pmid, n_clauses HAVING count(DISTINCT clause) = n_clauses
    ), vocabulary AS (
        SELECT token, count(*) AS n_articles FROM postings GROUP BY token
    )"""


ARCHIVE = f"""
    SELECT pmid, revision, title, abstract, journal, pub_year, lang FROM ({CURRENT_ARTICLES})"""

FOLDED_ARTICLES = f"""
    SELECT pmid, {ascii_fold_sql("title")} AS title, {ascii_fold_sql("abstract")} AS abstract
    FROM ({CURRENT_ARTICLES})"""

_EARLY_ARTICLES = CURRENT_ARTICLES.replace(
    "FROM abstracts", "FROM abstracts WHERE received_at < TIMESTAMP '2025-01-01'"
)
POSTING_CHANGES = f"""
    SELECT token, pmid,
        CASE WHEN a.occurrences IS NULL THEN 'insert' WHEN b.occurrences IS NULL THEN 'delete'
            ELSE 'update' END AS change,
        a.occurrences AS old_occurrences, b.occurrences AS new_occurrences
    FROM ({_postings(_EARLY_ARTICLES)}) a FULL JOIN ({POSTINGS}) b USING (token, pmid)
    WHERE a.occurrences IS DISTINCT FROM b.occurrences"""

COMMON_TOKENS = f"""
    SELECT token, count(*) AS approx_articles FROM ({POSTINGS}) GROUP BY token
    HAVING 20 * count(*) >= (SELECT count(*) FROM ({CURRENT_ARTICLES}))"""

WORD_HITS = f"{_build_search_ctes(_WHOLE_TERM_CLAUSES)} SELECT * FROM hits"
ALTERNATIVE_HITS = f"{_build_search_ctes()} SELECT * FROM hits"
WORD_HITS_WITH_FILES = f"""{_build_search_ctes(_WHOLE_TERM_CLAUSES)}
    SELECT term, pmid, hit_file FROM hits JOIN terms USING (term)"""
EXPORTED_HIT_LISTS = f"SELECT DISTINCT hit_file, pmid FROM ({WORD_HITS_WITH_FILES})"

PRUNED_HITS = f"""{_build_search_ctes()}, kept AS (
        SELECT term, count(*) AS hit_count, has_keyword FROM hits JOIN terms USING (term)
        GROUP BY term, has_keyword
        QUALIFY term = min(term) OVER (PARTITION BY count(*), has_keyword)
    )
    SELECT term, pmid, hit_count, has_keyword FROM hits JOIN kept USING (term)"""

HITS_AFTER_RERUN = f"""{_build_search_ctes(_WHOLE_TERM_CLAUSES)}
    SELECT DISTINCT hit_file, pmid, 1::BIGINT AS n_lines, true AS rerun
    FROM hits JOIN terms USING (term) WHERE has_keyword
    UNION ALL
    SELECT hit_file, pmid, count(*), false FROM hit_rows
    WHERE pmid IS NOT NULL AND hit_file NOT IN (SELECT hit_file FROM terms WHERE has_keyword)
    GROUP BY hit_file, pmid"""

HIT_COUNTS = f"""{_build_search_ctes()}
    SELECT term, count(pmid) AS hit_count, count(*) FILTER (n_terms = 1) AS n_exclusive
    FROM terms
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY pmid) AS n_terms FROM hits) USING (term)
    GROUP BY term"""

RESTRICTED_HITS = f"""{_build_search_ctes(postings=_postings(CURRENT_ARTICLES, "title"))}
    SELECT term, pmid, pub_year FROM hits JOIN ({CURRENT_ARTICLES}) USING (pmid)
    WHERE lower(lang) = 'eng' AND pub_year BETWEEN 2015 AND 2024"""


def _phrase_count_sql(tokens_col: str) -> str:
    match_predicate = f"lambda i: {tokens_col}[i + 1 : i + len(phrase)] = phrase"
    return f"coalesce(len(list_filter(range(len({tokens_col})), {match_predicate})), 0)"


PHRASE_HITS = f"""
    WITH phrases AS (
        SELECT term, {_words(ascii_fold_sql("term"))} AS phrase FROM ({DISTINCT_TERMS})
    ), fields AS (
        SELECT pmid, {_words(ascii_fold_sql("title"))} AS title_words,
            {_words(ascii_fold_sql("abstract"))} AS abstract_words
        FROM ({CURRENT_ARTICLES})
    ), texts AS MATERIALIZED (
        SELECT *, array_to_string(list_concat(title_words, abstract_words), ' ') AS text FROM fields
    ), joined AS MATERIALIZED (
        SELECT *, array_to_string(phrase, ' ') AS wording FROM phrases WHERE len(phrase) > 0
    ), counted AS MATERIALIZED (
        SELECT term, pmid, {_phrase_count_sql("title_words")} AS n_in_title,
            {_phrase_count_sql("abstract_words")} AS n_in_abstract
        FROM joined JOIN texts ON contains(text, wording)
    )
    SELECT * FROM counted WHERE n_in_title + n_in_abstract > 0"""

TOP_RANKED_HITS = f"""{_build_search_ctes()}, lengths AS (
        SELECT pmid, coalesce(sum(occurrences), 0) AS length,
            count(*) OVER () AS n_all, avg(coalesce(sum(occurrences), 0)) OVER () AS mean_length
        FROM ({CURRENT_ARTICLES}) LEFT JOIN postings USING (pmid) GROUP BY pmid
    ), scored AS (
        SELECT term, pmid, sum(
            ln(1 + (n_all - n_articles + 0.5) / (n_articles + 0.5)) * 2.2 * occurrences
            / (occurrences + 1.2 * (0.25 + 0.75 * length / mean_length))
        ) AS score
        FROM hits JOIN (SELECT DISTINCT term, token FROM needs) USING (term)
            JOIN postings USING (token, pmid) JOIN vocabulary USING (token)
            JOIN lengths USING (pmid)
        GROUP BY term, pmid
    )
    SELECT term, pmid,
        (row_number() OVER (PARTITION BY term ORDER BY round(score, 6) DESC, pmid))::INT
            AS hit_rank,
        score
    FROM scored QUALIFY hit_rank <= 10"""

UNKNOWN_WORDS = f"""{_build_search_ctes()}, strange AS (
        SELECT DISTINCT term, token FROM needs
        ANTI JOIN hits USING (term) ANTI JOIN vocabulary USING (token)
    )
    SELECT term, s.token, v.token AS suggestion, n_articles AS suggestion_articles
    FROM strange s LEFT JOIN vocabulary v ON levenshtein(s.token, v.token) = 1
    QUALIFY row_number() OVER (PARTITION BY term, s.token ORDER BY n_articles DESC, v.token) = 1"""

LOCAL_REMOTE_AGREEMENT = f"""{_build_search_ctes()}, sizes AS (
        SELECT hit_file, count(DISTINCT pmid) AS n_remote FROM hit_rows GROUP BY hit_file
    )
    SELECT term, count(hits.pmid) AS n_local, n_remote, count(pairs.pmid) AS n_both,
        n_both / nullif(n_local, 0) AS local_precision, n_both / nullif(n_remote, 0) AS local_recall
    FROM terms JOIN sizes USING (hit_file) LEFT JOIN hits USING (term)
        LEFT JOIN ({HIT_PAIRS}) pairs USING (hit_file, pmid)
    GROUP BY term, n_remote"""
