"""Test disease mention spans. All diseases and articles are synthetic."""

from litcurate.operators.mentions import find_mentions
from tests.support import make_df, rows

NAMES = [
    (5, "Zorp"),
    (4, "Zorp syndrome"),
    (3, "ZORP-syndrome!"),
    (2, "syndrome of Weiss café"),
    (1, "la la"),
    (None, "of"),
    (0, "症例"),
]


def mentions(spark, *articles):
    names_df = make_df(spark, "disorder_id long, name string", NAMES)
    article_rows = [(pmid, *fields) for pmid, fields in enumerate(articles)]
    mentions_df = find_mentions(
        names_df,
        make_df(spark, "pmid long, title string, abstract string", article_rows),
    )
    return rows(mentions_df)


def test_returns_leftmost_longest_matches_with_original_text_offsets(spark):
    accented = "syndrome of Weiß\ncafe\N{COMBINING ACUTE ACCENT}"
    actual = mentions(
        spark,
        ("\U0001f600 Zörp  syndrome of Weiss cafe", f"({accented}) Zorps"),
        ("Zorp", "syndrome"),
        (None, "la la la"),
        ("症例 of", None),
    )
    assert actual == [
        (0, 2, 16, "Zörp  syndrome", 3),
        (0, 32, 54, accented, 2),
        (1, 0, 4, "Zorp", 5),
        (2, 1, 6, "la la", 1),
    ]


def test_tags_very_long_abstract_without_truncation(spark):
    actual = mentions(spark, ("", "la " * 100_001))
    assert len(actual) == 50_000 and actual[-1] == (0, 299_995, 300_000, "la la", 1)
