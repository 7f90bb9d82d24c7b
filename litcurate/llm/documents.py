"""Corpus table schemas and row-handling helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import first_per_key
from litcurate.scratch import measure
from litcurate.sizing import repartition_if_single_split
from litcurate.sources.tables import table_location

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Evaluation set items, which must be excluded from training data.
    "benchmark": "item_id long, text string",
    # Binary annotator labels (0 or 1) for a subset of the documents.
    "labels": "doc_id long, quality int, toxic int",
    # One embedding vector per row.
    "embeddings": "vec_id long, embedding array<float>",
}

ROW_KEY = ("_id", "_variant")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a directory that stores each table as `TABLE.parquet`."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_location(data_dir, table))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return non-null `text` that is safe to decode, with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition the corpus only if it has too few input files to use all cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_if_single_split(docs)
        if 2 * len(docs.inputFiles()) <= cores
        else docs
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`, partitioned for expensive per-row processing."""
    return ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `ROW_KEY`, used to join results back to a text even if its id is null or duplicated."""
    key = F.zeroifnull(F.col("doc_id").cast("long")), F.xxhash64(text_or_empty())
    return docs.withColumns(dict(zip(ROW_KEY, key)))


def is_held_out() -> Column:
    """Return whether a document is in the holdout third of the corpus, which no model trains on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter `docs` by the `(doc_id, kept)` verdicts, preserving all columns.

    `verdicts` has one row per row of `docs`. Rows with a null id are dropped. Rows sharing an id are
    deduplicated to the one with the longest text, which is retained if any of their verdicts keeps it.
    Only dropped and duplicate ids are joined. No text is shuffled while those can be broadcast; beyond
    that, mostly just their own texts are shuffled, up to a few hundred million ids.
    """
    has_id = F.col("doc_id").isNotNull()
    verdicts_by_id = verdicts.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated")
    )
    dropped_or_duplicate, metrics = measure(
        verdicts_by_id.filter(has_id & (~F.col("kept") | F.col("repeated"))),
        repeated=F.count_if("kept"),
    )
    docs_with_id = docs.filter(has_id).select("doc_id", F.struct("*").alias("row"))
    kept_docs = lookup_join(
        docs_with_id,
        dropped_or_duplicate.select("doc_id"),
        ["doc_id"],
        "left_anti",
        sparse=True,
    )
    if metrics["repeated"]:
        duplicate_ids = dropped_or_duplicate.filter("kept").select("doc_id")
        duplicates = lookup_join(
            docs_with_id, duplicate_ids, ["doc_id"], "semi", sparse=True
        )
        order = [F.desc(F.length("row.text")), F.xxhash64(F.to_json("row"))]
        kept_docs = kept_docs.union(first_per_key(duplicates, ["doc_id"], order))
    return kept_docs.select("row.*")
