"""Small test corpora. All text in this module is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from litcurate.llm.documents import SCHEMAS
from tests.support import make_df

# Names that the operators use for their intermediate or output columns.
CLASHING_NAMES = (
    "_id _rank _salt _variant block component digest ids keys kept lang_pred n_bytes node row score"
    " seed shard size slot spans tokens toxic"
).split()


def words(seed, count):
    """Generate `count` pseudo-random words, with very little overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghiklmnoprstuvwy", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(words(seed, count))


def edge_case_rows():
    """Return document rows covering nulls, blanks, duplicates and very long text.

    Each row is (doc_id, text, lang, source, n_chars).
    """
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a",
        "123 !?",
        "nul\0byte \U0001f600 \N{NO-BREAK SPACE}İß 症例 ▁ <s>",
        random_text("long", 120_000),
        "x" * 70_000,
        random_text("twice", 90),
        random_text("twice", 90),
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[3],
        rows[8],
        (-(2**63), random_text("least", 70), None, None, None),
        (2**63 - 1, random_text("greatest", 70), "en", None, -1),
        (None, random_text("nameless", 70), "en", "web", 5),
        (None, None, None, None, None),
    ]


def documents(spark, rows):
    """Build a documents DataFrame from tuples, filling omitted trailing columns with nulls."""
    return make_df(spark, SCHEMAS["documents"], rows)


def with_clashing_columns(docs):
    return docs.withColumns({name: F.lit("theirs") for name in CLASHING_NAMES})


def read_sample_rows(folder, table="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def sql_rows(folder, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return sorted(connection.sql(statement).fetchall())
