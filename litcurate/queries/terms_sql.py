"""DuckDB SQL for the queries in `terms`, plus text expressions shared with other SQL modules."""

import unicodedata

# Each entry is a letter or punctuation mark followed by its ASCII transliteration. This list is
# maintained separately from the library's mapping so that an error in either causes a mismatch.
_TRANSLITERATIONS = (
    "ßss æae œoe øo łl đd αa βb γg δd εe ζz ηe θth ιi κk λl μm νn ξx οo πp ρr ςs σs τt υu φph χkh "
    "ψps ωo –- ’'"
)


def _build_accent_mapping() -> tuple[str, str]:
    """Return the characters that decompose to an ASCII letter plus marks, and their base letters."""
    base_chars = {
        chr(codepoint): unicodedata.normalize("NFD", chr(codepoint))[0]
        for codepoint in range(128, 0xD800)
    }
    accent_map = {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(accent_map), "".join(accent_map.values())


_ACCENTED, _UNACCENTED = _build_accent_mapping()


def ascii_fold_sql(expr: str) -> str:
    """Return a SQL expression that folds `expr` to ASCII."""
    for entry in _TRANSLITERATIONS.replace("'", "''").split():
        upper_char = "ẞ" if entry[0] == "ß" else entry[0].upper()
        expr = f"replace({expr}, '{entry[0]}', '{entry[1:]}')"
        expr = f"replace({expr}, '{upper_char}', '{entry[1:].upper()}')"
    unaccented = f"translate({expr}, '{_ACCENTED}\N{NO-BREAK SPACE}', '{_UNACCENTED} ')"
    return rf"regexp_replace({unaccented}, '[\x{{300}}-\x{{36F}}]', '', 'g')"


def slug(expr: str) -> str:
    """Return a SQL expression that converts `expr` to a file stem."""
    return (
        rf"regexp_replace(regexp_replace({expr}, '[^\pL\pN ._]', '_', 'g'), ' +$', '')"
    )


def _normalize_sql(expr: str) -> str:
    return f"replace(replace({expr}, ' and/or ', ' or '), ' or/and ', ' or ')"


def _group_alternatives_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '[\pL\pN_-]+ or [\pL\pN_]+', '(\0)', 'g')"


SEARCH_TEXT = f"replace({ascii_fold_sql('term')}, ' with ', ' ')"
HAS_KEYWORD = "contains(lower(term), 'syndrome')"
_AND_QUERY = rf"""
    CASE WHEN term IS NOT NULL THEN
        coalesce(array_to_string(regexp_extract_all({SEARCH_TEXT}, '[^\s\v]+'), ' AND '), '')
    END"""

FOLDED_TERMS = f"""
    SELECT term_no, {ascii_fold_sql("term")} AS folded, {_AND_QUERY} AS and_query FROM query_terms"""
AND_QUERIES = f"SELECT term_no, {_AND_QUERY} AS and_query FROM query_terms"
NORMALIZED_TERMS = (
    f"SELECT term_no, {_normalize_sql('term')} AS normalized FROM query_terms"
)
GROUPED_TERMS = (
    f"SELECT term_no, {_group_alternatives_sql('term')} AS grouped FROM query_terms"
)
KEYWORD_FLAGS = f"SELECT term_no, {HAS_KEYWORD} AS has_keyword FROM query_terms"
FILE_STEMS = f"SELECT term_no, {slug('term')} AS slug FROM query_terms"
DISTINCT_TERMS = "SELECT DISTINCT term FROM query_terms WHERE term IS NOT NULL"
TERM_SLUGS = f"""
    SELECT term, slug, count(*) OVER same AS n_terms, count(*) OVER same > 1 AS collides
    FROM (SELECT term, {slug("term")} AS slug FROM ({DISTINCT_TERMS}))
    WINDOW same AS (PARTITION BY slug)"""
