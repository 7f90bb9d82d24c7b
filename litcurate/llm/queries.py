"""Queries that run each operator with production settings on a directory of corpus tables.

Each query takes `(spark, data_dir)`. When an operator returns texts or token ids, its query
returns their digests instead, so that two runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from litcurate.llm import (
    decontamination,
    exact_duplicates,
    language,
    near_duplicates,
    periodic_runs,
    pieces,
    repeats,
    resampling,
    secret_scan,
    sharding,
    top_k,
    toxicity,
    training_order,
)
from litcurate.llm.documents import is_held_out, read_table
from litcurate.scratch import new_scratch_path

SHARDS = 24
TRAINING_KEY = "epoch-1"
NEIGHBOURS = 5
QUERY_EVERY = 50


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked token count and matched benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    n_leaked_tokens = F.size("leaked_tokens").cast("long").alias("n_leaked_tokens")
    items = F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items")
    return contamination.select("doc_id", "contaminated", n_leaked_tokens, items)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return near_duplicates.find_near_duplicates(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = _read_documents(spark, data_dir)
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return pieces.encode_pieces(_read_documents(spark, data_dir), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    duplicates = exact_duplicates.find_exact_duplicates(
        _read_documents(spark, data_dir)
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes.

    Shard boundaries are recomputed when the shard count changes, so `grown_shard` is always null.
    """
    _, assignments = sharding.plan_shards(_read_documents(spark, data_dir), SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards and return their sequence index."""
    model_file = pieces.model_path()
    tokenizer = SentencePieceProcessor(model_file=model_file)
    shards_dir = training_order.write_training_shards(
        pieces.pack_pieces(_read_documents(spark, data_dir), model_file),
        new_scratch_path(spark, "training-shards"),
        tokenizer.vocab_size(),
        tokenizer.eos_id(),
        TRAINING_KEY,
    )
    return training_order.read_index(spark, shards_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return per-document removal counts and a digest of the rest."""
    return repeats.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repetitive run, and run and collapsed-text digests.

    The most repetitive run has the highest length-to-period ratio. Ties go to the first run.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return F.when(keep_best, best).otherwise(run)

    def format_run(run: Column) -> Column:
        return F.format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    with_runs = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    return with_runs.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def looping_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each document's periodic runs and a digest of its collapsed text."""
    return run_digests(_read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_k.search_top_k(query_vectors, embeddings, NEIGHBOURS)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 25% sample."""
    docs = _read_documents(spark, data_dir)
    model = resampling.fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    return resampling.resample(docs, model).drop("kept")
