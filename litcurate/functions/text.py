"""ASCII folding and tokenization, shared by articles and search terms to keep them consistent."""

import re
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII replacements for Latin letters with no Unicode decomposition, then for the Greek alphabet.
# Uppercase letters use the same replacements, uppercased.
LETTER_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "α": "a",
    "β": "b",
    "γ": "g",
    "δ": "d",
    "ε": "e",
    "ζ": "z",
    "η": "e",
    "θ": "th",
    "ι": "i",
    "κ": "k",
    "λ": "l",
    "μ": "m",
    "ν": "n",
    "ξ": "x",
    "ο": "o",
    "π": "p",
    "ρ": "r",
    "ς": "s",
    "σ": "s",
    "τ": "t",
    "υ": "u",
    "φ": "ph",
    "χ": "kh",
    "ψ": "ps",
    "ω": "o",
}
# ASCII replacements for typographic punctuation.
PUNCTUATION_REPLACEMENTS = {
    "\N{EN DASH}": "-",
    "\N{RIGHT SINGLE QUOTATION MARK}": "'",
    "\N{NO-BREAK SPACE}": " ",
}

# Single spaces are deliberately not matched, so most of a text needs no replacement.
_SEPARATOR_PATTERN = r"\P{Alnum}(?:\P{Alnum}++|(?<! ))"
_COMBINING_MARKS = range(0x0300, 0x0370)
# The Angstrom sign is the last character that decomposes into an ASCII letter.
_DECOMPOSABLE = range(0x00C0, 0x212C)


def _build_folding_map() -> dict[str, str]:
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in _DECOMPOSABLE
    }
    uppercase_replacements = {
        "ẞ" if letter == "ß" else letter.upper(): replacement.upper()
        for letter, replacement in LETTER_REPLACEMENTS.items()
    }
    return (
        {
            letter: base
            for letter, base in base_chars.items()
            if base in string.ascii_letters
        }
        | LETTER_REPLACEMENTS
        | uppercase_replacements
        | PUNCTUATION_REPLACEMENTS
        | {chr(code): "" for code in _COMBINING_MARKS}
    )


FOLDING_MAP = _build_folding_map()

_FOLDING_TABLE = str.maketrans(FOLDING_MAP)
_NON_ASCII_BYTES = re.compile(rb"[\x80-\xff][\x80-\xff]*")
_TOKEN_BYTES = bytes(
    code if bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


def _build_fold_sql(text: str) -> str:
    """Build a SQL expression that applies `FOLDING_MAP` to the SQL expression `text`."""
    for char, replacement in FOLDING_MAP.items():
        if len(replacement) > 1:
            text = f"replace({text}, '{char}', '{replacement}')"
    single_char_map = {
        char: replacement
        for char, replacement in FOLDING_MAP.items()
        if len(replacement) == 1
    }
    deleted_chars = "".join(
        char for char, replacement in FOLDING_MAP.items() if not replacement
    )
    from_chars = "".join(single_char_map) + deleted_chars
    to_chars = "".join(single_char_map.values())
    return f"translate({text}, {_quote_sql_string(from_chars)}, {_quote_sql_string(to_chars)})"


_FOLD_SEGMENT_SQL = (
    f"stretch -> if(stretch < chr(128), stretch, {_build_fold_sql('stretch')})"
)


def ascii_fold(text: Column) -> Column:
    """Fold accented Latin letters and Greek letters to ASCII, leaving other scripts unchanged.

    `FOLDING_MAP` is applied only to non-ASCII segments, because applying it costs far more per
    character than finding those segments.
    """
    segments = F.regexp_extract_all(text, F.lit(r"\p{ASCII}++|\P{ASCII}++"), 0)
    folded = F.array_join(
        F.call_function("transform", segments, F.expr(_FOLD_SEGMENT_SQL)), ""
    )
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(folded)


def folded_tokens(folded: Column) -> Column:
    """Tokenize already folded text into lowercase runs of ASCII letters and digits."""
    return F.regexp_extract_all(F.lower(folded), F.lit(r"\p{Alnum}++"), 0)


def spaced_tokens(text: Column) -> Column:
    """Tokenize text into a token string, with a single space on either side of each token.

    No stemming or stop-word removal is applied. A token string is several times cheaper to store,
    copy and search than an array, and phrase matching becomes a substring search.
    """
    padded = F.concat(F.lit(" "), F.lower(ascii_fold(text)), F.lit(" "))
    return F.regexp_replace(padded, _SEPARATOR_PATTERN, " ")


def _fold_matched_bytes(stretch: re.Match[bytes]) -> bytes:
    return stretch[0].decode(errors="replace").translate(_FOLDING_TABLE).encode()


def only_tokens(text: bytes) -> bytes:
    """Tokenize UTF-8 bytes like `spaced_tokens`, but without normalizing the number of spaces.

    When a task already has the text in Python, a byte translation table is far cheaper than a regex.
    """
    folded = text if text.isascii() else _NON_ASCII_BYTES.sub(_fold_matched_bytes, text)
    return folded.translate(_TOKEN_BYTES)


def join_tokens(tokens: Column) -> Column:
    """Convert a token array, or an unpadded string of tokens, to a space-padded token string."""
    return F.concat_ws(" ", F.lit(""), tokens, F.lit(""))


def split_tokens(token_string: Column) -> Column:
    """Split a token string into an array, preserving order and duplicates."""
    return F.when(token_string == " ", F.array()).otherwise(
        F.split(F.trim(token_string), " ")
    )


def count_tokens(token_string: Column) -> Column:
    """Count the tokens in a token string."""
    return (
        F.octet_length(token_string)
        - F.octet_length(F.replace(token_string, F.lit(" ")))
        - 1
    )


def has_token(token_string: Column, token: Column) -> Column:
    """Return whether a token string contains the given token."""
    return token_string.contains(F.concat(F.lit(" "), token, F.lit(" ")))


def occurrences(token_string: Column, phrase: Column) -> Column:
    """Count the occurrences of a phrase in a token string, including overlapping ones.

    `phrase` is one token, or several separated by single spaces.
    """
    first_token = F.substring_index(phrase, " ", 1)
    rest = F.substr(phrase, F.length(first_token) + 1)
    pattern = F.concat(F.lit(" "), first_token, F.lit("(?="), rest, F.lit(" )"))
    return F.regexp_count(token_string, pattern).cast("long")


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing `suffix` from the text, if present."""
    stripped = F.left(text, F.length(text) - len(suffix))
    return F.when(text.endswith(suffix), stripped).otherwise(text)


def identifier(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a long. Null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))
