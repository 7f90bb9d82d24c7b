import re
import string
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litcurate.functions import packages, terms, text
from tests.support import make_df


def apply(spark, function, values):
    df = make_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


EXAMPLES = {
    text.ascii_fold: {
        "Sjögren, Sjo\N{COMBINING DIAERESIS}gren": "Sjogren, Sjogren",
        "ß ẞ æ Æ œ Œ ø Ø ł Ł đ Đ": "ss SS ae AE oe OE o O l L d D",
        "αβγδεζηθικλμνξοπρςστυφχψω": "abgdezethiklmnxoprsstuphkhpso",
        "ΘΣΦΧΨΩ": "THSPHKHPSO",
        "3\N{EN DASH}7 it’s\N{NO-BREAK SPACE}": "3-7 it's ",
        "症例 анализ ά ǿ ﬁ 😀\x80": "症例 анализ ά ǿ ﬁ 😀\x80",
        "": "",
        None: None,
    },
    text.spaced_tokens: {
        "X-linked  (β2),\nİris_7": " x linked b2 iris 7 ",
        "a症例b": " a b ",
        "---": " ",
        "": " ",
    },
    text.identifier: {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "7\n": None,
        "-7": None,
    },
    terms.slug: {
        "(a or b) Sjögren-x  ": "_a or b_ Sjögren_x",
        " e\N{COMBINING ACUTE ACCENT}\t😀.": " e___.",
        "  ": "",
    },
    terms.name_to_term: {
        "renal and/or hepatic cyst": "(renal or hepatic) cyst",
        "a or/and b And/Or c": "(a or b) And/Or c",
        "a or b or c": "(a or b) or c",
        "x-linked or y-linked": "(x-linked or y)-linked",
        "Sjögren or Behçet": "(Sjögren or Behçet)",
    },
    terms.and_query: {
        "Weiß  ataxia with tremor": "Weiss AND ataxia AND tremor",
        "a With b": "a AND With AND b",
        "a with with b": "a AND with AND b",
        "(a or b)": "(a AND or AND b)",
        " \t": "",
    },
    terms.has_keyword: {"Zorp SYNDROMEs": True, "syndrom": False},
    terms.word_clauses: {"(a or b) a": [[["a", "or", "b"]]], "---": []},
    terms.alternative_clauses: {
        "(x-linked or y)z": [[["z"]], [["x", "linked"], ["y"]]],
        "(--- or b) (+ or -)": [[["b"]]],
        "(a OR b)": [[["a", "or", "b"]]],
        "(a b or c)": [[["a", "b", "or", "c"]]],
    },
    packages.package_date: {
        "/a.b/oa_x_xml.incr.2024-02-29.filelist.csv": date(2024, 2, 29),
        "oa_x_xml.incr.2025-02-29.filelist.csv": None,
        "oa_x_xml.incr.2025-2-3.filelist.csv": None,
        "no dots": None,
    },
    packages.path_group: {
        "/mirror/oa_comm/xml/a/xml/b": "comm",
        "/mirror/oa_comm/txt/a": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES)
def test_column_function_returns_expected_values(spark, function):
    assert apply(spark, function, EXAMPLES[function]) == EXAMPLES[function]


def test_folding_map_covers_every_letter_that_decomposes_to_ascii():
    for code_point in range(128, 0x110000):
        base = unicodedata.normalize("NFD", chr(code_point))[0]
        if base in string.ascii_letters:
            assert text.FOLDING_MAP[chr(code_point)] == base


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text("aZ9  -\n_éßΘ\N{COMBINING TILDE}症😀", max_size=12), min_size=40)
)
def test_term_and_article_tokenizers_agree(spark, texts):
    def apply_tokenizers(value):
        token_string = text.spaced_tokens(value)
        token_array = text.folded_tokens(text.ascii_fold(value))
        is_equal = text.join_tokens(token_array) == token_string
        return F.struct(
            text.split_tokens(token_string),
            token_array,
            text.count_tokens(token_string),
            is_equal,
        )

    for value, actual in apply(spark, apply_tokenizers, texts).items():
        tokens = re.findall(
            "[a-z0-9]+", value.translate(str.maketrans(text.FOLDING_MAP)).lower()
        )
        assert tuple(actual) == (tokens, tokens, len(tokens), True)


def test_occurrences_counts_overlaps_and_respects_token_boundaries(spark):
    expected = {"la": 4, "la la": 2, "l": 0, "la lab": 1, "lab la la": 0}
    token_string = F.lit(" la la la lab la ")
    assert (
        apply(spark, lambda phrase: text.occurrences(token_string, phrase), expected)
        == expected
    )


def test_long_text_is_tokenized_without_truncation(spark):
    long_text = F.concat(F.repeat(F.lit("é😀"), 200_000), F.lit("last"))
    token_string = text.spaced_tokens(long_text)
    assert spark.range(1).select(
        text.count_tokens(token_string), F.right(token_string, F.lit(5))
    ).first() == (
        200_001,
        "last ",
    )
