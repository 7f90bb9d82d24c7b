import hashlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from litcurate.llm import pieces, queries
from tests.llm.corpora import edge_case_rows, read_sample_rows
from tests.support import assert_same_rows, rows

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "▁", "a", "e", "in", "the", ".", "-", "é", "<s>"]
)
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=120).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.model_path())


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(**pieces.load_vocabulary(pieces.model_path()))


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@example(texts=[" " * n + "x" for n in range(70)])
@example(texts=["-" * 49, "international" * 40, "<0x41>\0\U0010ffff"])
def test_encoder_matches_sentencepiece(encoder, library, texts):
    offsets, ids = encoder.encode(texts)
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == library.encode(texts, add_eos=True)


def test_check_detects_incorrect_merge_order():
    vocabulary = pieces.load_vocabulary(pieces.model_path())
    reversed_encoder = pieces.PieceEncoder(
        **vocabulary | {"ranks": -vocabulary["ranks"]}
    )
    texts = ["international understanding"]
    with pytest.raises(ValueError, match="differently"):
        reversed_encoder.check(texts, *reversed_encoder.encode(texts))


def test_query_matches_sentencepiece(spark, sample_tables, library):
    def build_expected_row(doc_id, text, *_):
        ids = library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    actual = queries.piece_round_trips(spark, sample_tables).collect()
    assert_same_rows(
        actual, [build_expected_row(*row) for row in read_sample_rows(sample_tables)]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, library):
    encoded_df = pieces.encode_pieces(odd_docs, check=False, decode=True)
    expected = [
        (
            doc_id,
            library.encode(text or "", add_eos=True),
            (text or "").replace("▁", " "),
        )
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_same_rows(rows(encoded_df, "doc_id", "ids", "decoded"), expected)
    assert pieces.encode_pieces(no_docs).isEmpty()
