"""The stored index for searches across scripts. All diseases and articles are made up."""

from unittest.mock import patch

import pytest

from litcurate.functions.scripts import build_transliteration_map
from litcurate.operators import corpus
from litcurate.plans import indexes
from litcurate.plans.search import search_any_script
from litcurate.queries import search
from tests.odd_rows import LATE
from tests.support import rows, write_table


def test_a_spelling_does_not_depend_on_the_other_characters(spark):
    characters = "ب\N{ARABIC FATHA}カー病ш"
    alone = {c: build_transliteration_map(spark, c)[c] for c in characters}
    assert build_transliteration_map(spark, characters) == alone
    assert alone["\N{ARABIC FATHA}"] == alone["ー"] == ""


def test_the_index_gives_the_hits_of_a_scan(in_every_setting):
    def test(session, folder):
        looked_up = search.search_any_script_indexed(session, folder)
        assert rows(looked_up) == rows(search.search_any_script(session, folder))

    in_every_setting(test)


@pytest.mark.parametrize("plans", ["spark", "large_scale"])
def test_a_later_search_spells_only_changed_and_doubtful_articles(
    request, plans, tmp_path
):
    session = request.getfixturevalue(plans)
    archive, index, output = (
        f"{tmp_path}/{name}" for name in ("archive", "index", "out")
    )
    terms = write_table(
        tmp_path, "query_terms", enumerate(["Шаркова", "糖尿病", "(尿糖 or Зорп)"])
    )

    def search_after(name, records):
        """The hits, and the pmids that were spelled for the index and to settle a doubt."""
        feed = write_table(tmp_path, "abstracts", records, name)
        indexes.archive_abstracts(session, feed, archive)
        spell = corpus.tokenized_in_any_script
        with patch.object(corpus, spell.__name__, wraps=spell) as spelled:
            store = search_any_script(session, terms, archive, output, index=index)
        pmids = [
            [row[0] for row in rows(call.args[0], "pmid")]
            for call in spelled.call_args_list
        ]
        return rows(store.hits(), "pmid", "term"), pmids

    titles = [
        "Синдром Шаркова",
        "Sharkova",
        "该糖尿病例",
        "病人尿糖",
        "Zorp",
        "Другое",
        None,
    ]
    hits, spelled = search_after(
        "first", [(n, 1, LATE, False, t) for n, t in enumerate(titles)]
    )
    unchanged = [(3, "(尿糖 or Зорп)"), (4, "(尿糖 or Зорп)")]
    assert hits == [(0, "Шаркова"), (1, "Шаркова"), (2, "糖尿病"), *unchanged]
    assert spelled == [list(range(7)), [2, 3, 4]]

    revised = [(1, 2, LATE, True), (2, 2, LATE, False, "Шаркова")]
    hits, spelled = search_after(
        "second", [*revised, (7, 1, LATE, False, "tang niao bing")]
    )
    assert hits == [(0, "Шаркова"), (2, "Шаркова"), *unchanged, (7, "糖尿病")]
    assert spelled == [[2, 7], [3, 4, 7]]


def test_both_kinds_of_index_can_share_a_location(spark, tmp_path):
    feed = write_table(tmp_path, "abstracts", [(1, 1, LATE, False, "Zorp Зорп")])
    usual = indexes.index_abstracts(spark, feed, f"{tmp_path}/index")
    any_script = indexes.index_abstracts(
        spark, feed, f"{tmp_path}/index", any_script=True
    )
    assert rows(usual.postings()) == [("zorp", 1, 1)]
    assert rows(any_script.postings()) == [("zorp", 1, 2)]
