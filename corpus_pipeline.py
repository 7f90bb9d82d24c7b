"""Standard pipeline from raw documents to token ids, built from the operators in `litcurate.llm`.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` holds the corpus tables. Every
stage but the last filters `docs` without modifying its rows. Empty input gives empty output, and
extra columns pass through regardless of their names. Documents are never split, so a task's memory
usage scales with its longest text.
"""

import argparse
import hashlib
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.llm.decontamination import drop_contaminated
from litcurate.llm.documents import filter_kept_documents, read_table, text_or_empty
from litcurate.llm.exact_duplicates import find_exact_duplicates
from litcurate.llm.language import LanguageModel, drop_unidentified, fit_language_model
from litcurate.llm.near_duplicates import find_near_duplicates
from litcurate.llm.pieces import encode_pieces, model_path
from litcurate.scratch import discarding_scratch, new_scratch_path
from litcurate.session import build_session
from litcurate.sinks.parts import last_run, read_metadata, write_metadata
from litcurate.sinks.tables import load_table, save_table

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model: str | None = None
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not clearly in a known language.

    The language model is loaded from the `model` path if given, and otherwise fitted on the rows
    that have a `lang`. If it has no languages, identification is skipped: a warning is logged and
    every text that contains a letter is kept.
    """
    language_model = (
        LanguageModel.load(spark, model) if model else fit_language_model(docs)
    )
    if language_model.languages:
        return drop_unidentified(docs, language_model)
    log.warning("no language is known, so only the texts without a letter are dropped")
    return docs.filter(text_or_empty().rlike(r"\p{L}"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, treating null as empty. Rows without an id are dropped."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Keeps blank texts and drops rows without an id."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. Null is treated as empty."""
    return encode_pieces(docs.select("doc_id", "text"), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def _table_fingerprint(table: DataFrame) -> int:
    """Return a hash that changes when any of the table's files is added, removed or rewritten."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    file_hashes = table.select(file_hash.alias("file")).distinct()
    return file_hashes.agg(F.zeroifnull(F.bit_xor("file"))).first()[0]


def _stage_input_digests(
    spark: SparkSession, sf_dir: str, language_model: str | None
) -> dict[str, list]:
    """Return digests of each stage's inputs, excluding the previous stage's output."""
    first_stage_inputs = [read_table(spark, sf_dir, "documents")]
    if language_model:
        first_stage_inputs.append(load_table(spark, language_model))
    return {
        STAGES[0][0]: list(map(_table_fingerprint, first_stage_inputs)),
        "decontamination": [_table_fingerprint(read_table(spark, sf_dir, "benchmark"))],
        "sentencepiece": [hashlib.sha256(Path(model_path()).read_bytes()).hexdigest()],
    }


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    language_model: str | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    If no text in the corpus has a `lang`, `language_model` must be the path of a saved model;
    otherwise a ValueError is raised.

    Each stage is checkpointed as the Parquet table `output/STAGE` (by default in the shared scratch
    directory) and read back, so losing an executor recomputes at most one stage's tasks. Rerunning
    with the same `output` resumes from the first stage that is incomplete, or whose input files or
    model changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    docs_with_text = docs.dropna(subset=["text"])
    if (
        not language_model
        and docs_with_text.dropna(subset=["lang"]).isEmpty()
        and not docs_with_text.isEmpty()
    ):
        raise ValueError(
            "no text has a lang to learn from; give a saved language model"
        )
    input_digests = (
        _stage_input_digests(spark, sf_dir, language_model) if output else {}
    )
    output = output or new_scratch_path(spark, "pipeline")
    lineage = []
    for name, stage in STAGES:
        path = f"{output}/{name}"
        lineage_path = f"{output}/made_from/{name}"
        lineage += input_digests.get(name, [])
        if read_metadata(spark, lineage_path) != [last_run(spark, path), *lineage]:
            options = {"model": language_model} if stage is keep_known_languages else {}
            with discarding_scratch(spark):
                save_table(stage(spark, docs, sf_dir, **options), path)
            write_metadata(spark, lineage_path, [last_run(spark, path), *lineage])
        docs = load_table(spark, path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table per stage")
    parser.add_argument(
        "--language-model", help="a saved model, for a corpus without labels"
    )
    args = parser.parse_args(argv)
    spark = build_session("litcurate corpus pipeline", args.master)
    run(spark, args.data_dir, args.output, args.language_model)
    for name, _ in STAGES:
        print(name, load_table(spark, f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
