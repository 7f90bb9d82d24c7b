from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from litcurate.llm import pieces, queries_sql
from litcurate.llm.documents import SCHEMAS, read_table
from litcurate.llm.language import fit_language_model
from litcurate.scratch import materialize
from litcurate.sinks.tables import load_table
from tests.llm import test_decontamination, test_exact_duplicates
from tests.llm.corpora import edge_case_rows, random_text, read_sample_rows, sql_rows
from tests.support import rows, stopped_at, write_table

CLEAN_DOCS = {n: random_text(n, 100) for n in range(5)}
FLAWED_DOCS = {
    10: "12345 !!!",
    11: CLEAN_DOCS[1].replace(" ", ""),
    12: CLEAN_DOCS[2] + " one more word",
    13: f"{random_text(13, 50)} {random_text('question', 20)}",
}


@pytest.fixture(scope="module")
def planted_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    records = [
        (doc_id, text, "en") for doc_id, text in (CLEAN_DOCS | FLAWED_DOCS).items()
    ]
    write_table(data_dir, SCHEMAS["documents"], records, "documents")
    write_table(
        data_dir, SCHEMAS["benchmark"], [(1, random_text("question", 20))], "benchmark"
    )
    return str(data_dir)


def test_tokenizes_only_clean_documents(spark, planted_tables):
    tokenizer = SentencePieceProcessor(model_file=pieces.model_path())
    result_df = corpus_pipeline.run(spark, planted_tables)
    assert rows(result_df, "doc_id", "ids", "round_trips") == [
        (doc_id, tokenizer.encode(text, add_eos=True), True)
        for doc_id, text in CLEAN_DOCS.items()
    ]


def test_pipeline_matches_chained_reference_implementations(
    spark, sample_tables, tmp_path
):
    result_df = corpus_pipeline.run(spark, sample_tables, f"{tmp_path}/out")
    records = rows(load_table(spark, f"{tmp_path}/out/language_id"))
    assert len(records) > 0.98 * len(read_sample_rows(sample_tables))
    dedup_results = sorted(test_exact_duplicates.brute_force(records))
    records = [
        row for row, result in zip(records, dedup_results, strict=True) if result[-1]
    ]
    write_table(tmp_path, SCHEMAS["documents"], records, "documents")
    components = sql_rows(tmp_path, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    records = [
        row for row, member in zip(records, components, strict=True) if member[-1]
    ]
    contamination = test_decontamination.brute_force(
        records, read_sample_rows(sample_tables, "benchmark")
    )
    tokenizer = SentencePieceProcessor(model_file=pieces.model_path())
    assert rows(result_df, "doc_id", "ids") == [
        (doc_id, tokenizer.encode(text, add_eos=True))
        for (doc_id, text, *_), (_, contaminated, *_) in zip(records, contamination)
        if not contaminated
    ]


def test_resumes_from_interrupted_stage(spark, planted_tables, tmp_path, capsys):
    with stopped_at("decontamination"):
        corpus_pipeline.run(spark, planted_tables, str(tmp_path))
    corpus_pipeline.main([planted_tables, str(tmp_path)])
    assert capsys.readouterr().out.split()[1::2] == ["8", "7", "6", "5", "5"]
    assert all(
        len(list((tmp_path / name).iterdir())) == 1
        for name, _ in corpus_pipeline.STAGES
    )


def test_reprocesses_changed_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("all", lambda spark, docs, sf_dir: docs)]
    )
    write_table(tmp_path, SCHEMAS["benchmark"], [], "benchmark")
    for records in (
        [(1, "first", "en")],
        [(1, "first", "en"), (2, "second", None)],
        [],
    ):
        write_table(tmp_path, SCHEMAS["documents"], records, "documents")
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        assert rows(result_df, "doc_id", "text", "lang") == records


def test_tokenizer_change_reruns_only_last_stage(
    spark, planted_tables, tmp_path, monkeypatch
):
    stages = [
        (name, lambda spark, docs, sf_dir: docs) for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    # The stubbed stages never load the model, so placeholder content is enough.
    for content in ("one model", "one model", "another"):
        Path(pieces.model_path()).write_text(content)
        corpus_pipeline.run(spark, planted_tables, f"{tmp_path}/out")
    assert [len(list(tmp_path.glob(f"out/{name}/*"))) for name, _ in stages] == [
        1,
        1,
        1,
        1,
        2,
    ]


def test_unlabelled_corpus_requires_saved_model(
    spark, planted_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    records = [
        (1, CLEAN_DOCS[1]),
        (2, "η γάτα κάθισε στο χαλί " * 9),
        (3, "123"),
        (4, None),
    ]
    write_table(tmp_path, SCHEMAS["documents"], records, "documents")
    with pytest.raises(ValueError, match="saved language model"):
        corpus_pipeline.run(spark, str(tmp_path))
    fit_language_model(read_table(spark, planted_tables, "documents")).save(
        spark, f"{tmp_path}/model"
    )
    filtered_df = corpus_pipeline.run(
        spark, str(tmp_path), language_model=f"{tmp_path}/model"
    )
    assert rows(filtered_df, "doc_id") == [(1,)]
    docs = read_table(spark, str(tmp_path), "documents")
    assert rows(corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [("language_id", 5), ("exact_dedup", 7), ("near_dedup", 5), ("decontamination", 0)],
)
def test_filter_stage_does_not_modify_edge_case_rows(
    spark, planted_tables, odd_docs, name, n_dropped
):
    filtered_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, odd_docs, planted_tables)
    )
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and filtered_df.exceptAll(odd_docs).isEmpty()
    )
    assert filtered_df.count() == len(edge_case_rows()) - n_dropped


def test_tokenizes_all_edge_case_rows(spark, planted_tables, odd_docs):
    tokenized_df = corpus_pipeline.tokenize(spark, odd_docs, planted_tables)
    assert rows(tokenized_df, "doc_id") == rows(odd_docs, "doc_id")


def test_empty_input_returns_empty_result(spark, tmp_path):
    for table in ("documents", "benchmark"):
        write_table(tmp_path, SCHEMAS[table], [], table)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
