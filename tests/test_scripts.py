"""Tests for transliteration and cross-script search. All diseases and articles are synthetic."""

import sys
import unicodedata

from pyspark.sql import functions as F

from litcurate.functions.scripts import Romanizer, build_transliteration_map
from litcurate.functions.text import spaced_tokens
from litcurate.queries import search, search_sql
from tests.odd_rows import LATE
from tests.support import (
    assert_same_rows,
    make_df,
    rows,
    sql_rows,
    read_table_rows,
    write_table,
)

TRANSLITERATION_CASES = {
    "Болезнь Альцгеймера, Щёкин": "bolezn altsgeimera shchekin",
    "сухои\N{COMBINING BREVE} Їжак": "sukhoi izhak",
    "Σύνδρομο β-Þór": "sundromo b thor",
    "糖尿病2型": "tang niao bing 2 xing",
    "カワサキ病、ｶﾜ": "ka wa sa ki bing ka wa",
    "한국 ＤＮＡ": "han gug dna",
    "სინდრომი ٤٢ ཀཁ": "sindromi 42 ka kha",
    "Weiß\U0001f600Sjögren m²": "weiss sjogren m",
    "": "",
}


def test_transliterates_text(spark):
    texts_df = make_df(spark, "text string", zip([*TRANSLITERATION_CASES, None]))
    tokens = F.trim(spaced_tokens(Romanizer(texts_df)(F.col("text"))))
    assert dict(rows(texts_df, "text", tokens)) == TRANSLITERATION_CASES | {None: None}


def test_any_character_transliterates_to_ascii(spark):
    characters = list(map(chr, range(0x80, sys.maxunicode, 37)))
    mapping = build_transliteration_map(
        spark, (c for c in characters if unicodedata.category(c) != "Cs")
    )
    assert all(
        romanized.isascii() and "\n" not in romanized for romanized in mapping.values()
    )
    romanized_letters = [
        romanized for char, romanized in mapping.items() if char.isalpha()
    ]
    assert romanized_letters.count("") < len(romanized_letters) / 100


def test_term_matches_native_script_and_romanized_text(spark, large_scale, tmp_path):
    titles = [
        "Синдром Шаркова",
        "Sindrom Sharkova",
        "该糖尿病例",
        "病人尿糖",
        "tang niao bing",
        "Zorp",
    ]
    write_table(
        tmp_path, "abstracts", [(n, 1, LATE, False, t) for n, t in enumerate(titles)]
    )
    expected = {
        "ШАРКОВА синдром": [0, 1],
        "Sharkova": [0, 1],
        "糖尿病": [2, 4],
        "(尿糖 or Зорп)": [3, 5],
        "病": [2, 3, 4],
        "Шаркова 病": [],
        "«»": [],
    }
    write_table(tmp_path, "query_terms", enumerate(expected))
    hits = sorted((term, pmid) for term, pmids in expected.items() for pmid in pmids)
    for session in (spark, large_scale):
        assert rows(search.search_any_script(session, str(tmp_path))) == hits
    assert rows(search.search_alternatives(spark, str(tmp_path))) == [("Sharkova", 1)]


def test_query_matches_default_search_on_transliterated_tables(spark, sample_tables):
    def transliterate(text):
        replacements = {"анализ": "analiz", "Анализ": "Analiz", "症例": " zhengli "}
        for word, romanized in replacements.items():
            text = text and text.replace(word, romanized)
        return text

    abstracts = [
        row._replace(
            title=transliterate(row.title), abstract=transliterate(row.abstract)
        )
        for row in read_table_rows(sample_tables, "abstracts")
    ]
    terms = [
        (term_no, transliterate(term))
        for term_no, term in read_table_rows(sample_tables, "query_terms")
    ]
    statement = search_sql.ALTERNATIVE_HITS
    expected = sql_rows(
        sample_tables, statement, abstracts=abstracts, query_terms=terms
    )
    actual = rows(search.search_any_script(spark, sample_tables))
    assert_same_rows([(transliterate(term), pmid) for term, pmid in actual], expected)
    assert set(actual) > set(sql_rows(sample_tables, statement))


def test_empty_tables(spark, empty_tables):
    assert search.search_any_script(spark, empty_tables).isEmpty()
