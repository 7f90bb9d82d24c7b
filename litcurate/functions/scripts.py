"""Transliterate text in any script to ASCII, so that names match across writing systems.

Characters are transliterated independently of context, so a term matches wherever it occurs in a
text. The mappings come from the ICU transliterator bundled with Spark, and are computed only for
the characters present in the input. They are then applied with built-in Spark functions.
"""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.text import FOLDING_MAP, folded_tokens

# Conventional English transliterations of the Russian alphabet, then of the additional Ukrainian,
# Serbian and Macedonian letters. ICU maps each to a single letter, such as "s" for "ш".
CYRILLIC_SPELLINGS = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "e",
    "ж": "zh",
    "з": "z",
    "и": "i",
    "й": "i",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ы": "y",
    "ь": "",
    "э": "e",
    "ю": "iu",
    "я": "ia",
    "ґ": "g",
    "є": "ie",
    "і": "i",
    "ђ": "dj",
    "ј": "j",
    "љ": "lj",
    "њ": "nj",
    "ћ": "c",
    "џ": "dzh",
    "ѕ": "dz",
}
# Scripts written without spaces between words, in addition to the East Asian ones.
_UNSPACED_SCRIPTS = ("THAI", "LAO", "KHMER", "MYANMAR", "TIBETAN")
# Wraps each syllable of an unspaced script. It separates tokens but is not whitespace.
_SYLLABLE_DELIMITER = "\x1f"
# Within an expression, each transliteration's index is encoded as a private-use code point.
_PLACEHOLDER_BASE = 0xF0000
_SYLLABLE_RUN_PATTERN = (
    rf"(?:{_SYLLABLE_DELIMITER}\p{{Alnum}}++{_SYLLABLE_DELIMITER}){{2,}}+"
)


def _transliterate_with_icu(spark: SparkSession, letters: list[str]) -> dict[str, str]:
    """Transliterate letters one at a time, since ICU's output for a mark depends on its context."""
    transliterator_class = getattr(spark._jvm, "com.ibm.icu.text.Transliterator")
    transliterator = transliterator_class.getInstance("NFKC; Any-Latin; Latin-ASCII")
    return {letter: transliterator.transliterate(letter) for letter in letters}


def _transliterate_char(letter: str, icu_result: str) -> str:
    name = unicodedata.name(letter, "")
    base = unicodedata.normalize("NFD", letter)[0].lower()
    override = FOLDING_MAP.get(
        letter, CYRILLIC_SPELLINGS.get(base, FOLDING_MAP.get(base))
    )
    if override is not None:
        return override
    if letter.isdecimal():
        return str(unicodedata.decimal(letter))
    replacement = re.sub("[^A-Za-z0-9]", "", icu_result)
    if (
        icu_result == letter
        and letter.isalpha()
        and unicodedata.category(letter) != "Lm"
    ):
        # ICU does not support this script. Fall back to the last word of the letter's Unicode
        # name, which is its sound or its number.
        replacement = re.split("[ -]", name)[-1].lower() or f"{ord(letter):x}"
    is_unspaced = unicodedata.east_asian_width(letter) in "WH" or name.startswith(
        _UNSPACED_SCRIPTS
    )
    return (
        f"{_SYLLABLE_DELIMITER}{replacement}{_SYLLABLE_DELIMITER}"
        if replacement and is_unspaced
        else replacement
    )


def build_transliteration_map(
    spark: SparkSession, characters: Iterable[str]
) -> dict[str, str]:
    """Map each character to its ASCII transliteration. `FOLDING_MAP` takes precedence; any other
    character that is not a letter, digit or mark maps to a space."""
    defaults = {character: FOLDING_MAP.get(character, " ") for character in characters}
    letters = [
        c for c in defaults if unicodedata.category(c).startswith(("L", "M", "Nd"))
    ]
    return defaults | {
        c: _transliterate_char(c, icu_result)
        for c, icu_result in _transliterate_with_icu(spark, letters).items()
    }


class Romanizer:
    """Transliterates text to ASCII, for the characters present in the texts it was built from.

    Construction scans the texts once to collect their distinct non-ASCII characters to the driver.
    The result is bounded by the size of the Unicode character set.
    """

    def __init__(self, texts: DataFrame) -> None:
        text = F.col(texts.columns[0])
        non_ascii_chars = F.array_distinct(
            F.regexp_extract_all(text, F.lit(r"\P{ASCII}"), 0)
        )
        char_rows = (
            texts.filter(_has_non_ascii(text))
            .select(F.explode(non_ascii_chars))
            .distinct()
            .collect()
        )
        self.spellings = build_transliteration_map(
            texts.sparkSession, sorted(row[0] for row in char_rows)
        )

    def __call__(self, text: Column) -> Column:
        replacements = sorted(set(self.spellings.values()))
        placeholders = {
            replacement: chr(_PLACEHOLDER_BASE + i)
            for i, replacement in enumerate(replacements)
        }
        translate_args = "".join(self.spellings), "".join(
            map(placeholders.get, self.spellings.values())
        )
        lookup = F.split(F.lit("\n".join(replacements)), "\n")

        def transliterate_segment(segment: Column) -> Column:
            encoded = F.regexp_extract_all(
                F.translate(segment, *translate_args), F.lit("(?s)."), 0
            )
            transliterated = F.transform(
                encoded, lambda c: F.get(lookup, F.ascii(c) - _PLACEHOLDER_BASE)
            )
            return F.when(
                _has_non_ascii(segment), F.array_join(transliterated, "")
            ).otherwise(segment)

        segments = F.regexp_extract_all(text, F.lit(r"\p{ASCII}++|\P{ASCII}++"), 0)
        romanized = F.array_join(F.transform(segments, transliterate_segment), "")
        return F.when(_has_non_ascii(text), romanized).otherwise(text)


def _has_non_ascii(text: Column) -> Column:
    return F.octet_length(text) > F.length(text)


def has_syllable_run(romanized: Column) -> Column:
    """Return whether a term has syllables that must be adjacent, which a word index cannot check."""
    return romanized.rlike(_SYLLABLE_RUN_PATTERN)


def tokens_and_runs(romanized: Column) -> Column:
    """Return a term's tokens, plus one phrase for each run of syllables that must be adjacent."""
    runs = F.regexp_extract_all(romanized, F.lit(_SYLLABLE_RUN_PATTERN), 0)
    phrases = F.transform(runs, lambda run: F.array_join(folded_tokens(run), " "))
    return F.concat(folded_tokens(romanized), phrases)
