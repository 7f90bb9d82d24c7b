"""Convert disease names to search terms, and search terms to match conditions on articles.

A term is parsed into *clauses*, typed `array<array<array<string>>>`. An article matches if it
satisfies every clause. A clause is an OR of one or two alternatives, and an alternative is an AND
of tokens. A phrase of space-separated tokens may appear in place of a single token.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from litcurate.functions.text import ascii_fold, folded_tokens, has_token

# A remote search falls back to this word alone when it does not recognize a term's other words.
KEYWORD = "syndrome"

# Variants of "or" in a disease name, in replacement order.
_CONNECTIVES = (" and/or ", " or/and ")
# Matches "word or word" in a disease name; only the first word may contain hyphens.
_ALTERNATIVES_PATTERN = r"[\p{L}\p{N}_-]++ or [\p{L}\p{N}_]++"
# Matches an "(a or b)" group in a search term.
_GROUP_PATTERN = r"\([^()\s]++ or [^()\s]++\)"
# Characters not allowed in the file names of search results.
_UNSAFE_FILENAME_CHARS = r"[^\p{L}\p{N} ._]"


def slug(term: Column) -> Column:
    """Return a term's file name stem. Slugs can collide, so never use one as a key."""
    return F.rtrim(F.regexp_replace(term, _UNSAFE_FILENAME_CHARS, "_"))


def hit_file(term: Column) -> Column:
    """Return the name of the CSV file that lists a term's hits."""
    return F.concat(slug(term), F.lit(".csv"))


def summary_file(term: Column) -> Column:
    """Return the name of the XML file that holds a term's hit count."""
    return F.concat(slug(term), F.lit(".xml"))


def has_keyword(term: Column, keyword: str = KEYWORD) -> Column:
    """Return whether the term contains the keyword as a case-insensitive substring."""
    return F.lower(term).contains(keyword.lower())


def normalize_connectives(name: Column) -> Column:
    """Replace "and/or" and "or/and" with "or"."""
    for connective in _CONNECTIVES:
        name = F.replace(name, F.lit(connective), F.lit(" or "))
    return name


def group_alternatives(name: Column) -> Column:
    """Parenthesize each "word or word" so that the OR takes precedence over the implicit AND."""
    return F.regexp_replace(name, _ALTERNATIVES_PATTERN, "($0)")


def name_to_term(name: Column) -> Column:
    """Convert a disease name to a search term."""
    return group_alternatives(normalize_connectives(name))


def normalize_search_term(term: Column) -> Column:
    """ASCII-fold a term and remove the stop word "with"."""
    return F.replace(ascii_fold(term), F.lit(" with "), F.lit(" "))


def and_query(term: Column) -> Column:
    """Build a Boolean query that joins the term's words with AND."""
    return F.array_join(
        F.regexp_extract_all(normalize_search_term(term), F.lit(r"\S++"), 0), " AND "
    )


def _drop_empty_arrays(arrays: Column) -> Column:
    return F.filter(arrays, lambda array: F.array_size(array) > 0)


def _build_and_clauses(required_tokens: Column) -> Column:
    return _drop_empty_arrays(
        F.array(_drop_empty_arrays(F.array(F.array_distinct(required_tokens))))
    )


def word_clauses(term: Column) -> Column:
    """Build clauses requiring every token. Parentheses are ignored and "or" is a literal token."""
    return _build_and_clauses(folded_tokens(normalize_search_term(term)))


def alternative_clauses(
    term: Column, tokens: Callable[[Column], Column] = folded_tokens
) -> Column:
    """Build clauses requiring one side of each "(a or b)" group and every ungrouped token."""
    normalized = normalize_search_term(term)
    or_clauses = F.transform(
        F.regexp_extract_all(normalized, F.lit(_GROUP_PATTERN), 0),
        lambda group: _drop_empty_arrays(F.transform(F.split(group, " or "), tokens)),
    )
    required_tokens = tokens(F.regexp_replace(normalized, _GROUP_PATTERN, " "))
    return F.concat(_build_and_clauses(required_tokens), _drop_empty_arrays(or_clauses))


def phrase_clauses(term: Column) -> Column:
    """Build clauses requiring every token, including "with", as a prefilter for phrase matching."""
    return _build_and_clauses(folded_tokens(ascii_fold(term)))


def clause_tokens(clauses: Column) -> Column:
    """Return the distinct tokens across all clauses."""
    return F.array_distinct(F.flatten(F.flatten(clauses)))


def matches_clauses(token_string: Column, clauses: Column) -> Column:
    """Return whether a space-delimited token string satisfies all clauses."""

    def matches_alternative(alternative: Column) -> Column:
        return F.forall(alternative, lambda token: has_token(token_string, token))

    return F.forall(clauses, lambda clause: F.exists(clause, matches_alternative))
