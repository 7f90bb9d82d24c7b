"""Check that unflagged documents are not shuffled, even when findings are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from litcurate.llm.decontamination import drop_contaminated
from litcurate.llm.documents import SCHEMAS, filter_kept_documents
from litcurate.llm.exact_duplicates import find_exact_duplicates
from litcurate.llm.repeats import remove_repeats
from litcurate.llm.secret_scan import find_secrets
from litcurate.scratch import materialize
from tests.llm.corpora import documents, random_text
from tests.support import make_df, rows, shuffled_rows

CLEAN_DOCS = {n: random_text(n, 80) for n in range(200)}
# The access key is a fake test value, not a real credential.
FLAWED_DOCS = {
    200: CLEAN_DOCS[0],
    201: random_text("question", 20),
    202: "AKIA" + "EXAMPLE" * 2,
}


@pytest.fixture(scope="module")
def docs(large_scale):
    df = documents(large_scale, (CLEAN_DOCS | FLAWED_DOCS).items())
    return df.withColumn("doc_id", F.col("doc_id").cast("int"))


def stored(df, column):
    """Return the materialized `df` and the maximum row count of any shuffle containing `column`."""
    with shuffled_rows(column) as row_counts:
        return materialize(df), max(row_counts)


def test_deduplication_shuffles_only_flagged_rows(docs):
    result_df, n_shuffled = stored(
        filter_kept_documents(docs, find_exact_duplicates(docs)), "row"
    )
    assert rows(result_df) == rows(docs.filter("doc_id != 200")) and n_shuffled == 1


def test_decontamination_shuffles_only_flagged_rows(docs, large_scale):
    benchmark = make_df(large_scale, SCHEMAS["benchmark"], [(1, FLAWED_DOCS[201])])
    result_df, n_shuffled = stored(drop_contaminated(docs, benchmark), "row")
    assert rows(result_df) == rows(docs.filter("doc_id != 201")) and n_shuffled == 1


def test_secret_scan_shuffles_only_flagged_rows(docs):
    result_df, n_shuffled = stored(find_secrets(docs), "text")
    assert rows(result_df.filter("size(spans) > 0"), "doc_id") == [(202,)]
    assert result_df.count() == 203 and n_shuffled == 1


def test_repeat_removal_shuffles_only_flagged_rows(docs):
    result_df, n_shuffled = stored(remove_repeats(docs), "text")
    assert rows(result_df.filter("size(spans) > 0"), "doc_id") == [(0,), (200,)]
    assert result_df.count() == 203 and n_shuffled == 2
