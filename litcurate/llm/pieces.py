"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Texts are split into words at every character bigram that occurs in no piece, since no merge can
cross such a boundary. Each distinct word in a batch is merged once by `agenda.PairMerger`. The
sentencepiece library provides the vocabulary, normaliser and decoder, and validates the token ids.
"""

import os
import sys
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from litcurate.llm.agenda import SYMBOL_BITS, PairMerger
from litcurate.llm.batches import (
    annotate,
    to_binary_array,
    to_list_array,
    to_code_points,
    get_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from litcurate.llm.training_order import get_token_dtype

DEFAULT_MODEL = "piece_bpe_32k.model"

_BIGRAM_HASH_BITS = 20


def model_path(model_dir: str | None = None) -> str:
    """Return the path of the default model in `model_dir`, falling back to `TOKENIZER_DIR`."""
    return os.path.join(model_dir or os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def _hash_char_bigrams(code_points: np.ndarray) -> np.ndarray:
    """Hash each character bigram to a bucket. Collisions are safe: they only make words longer."""
    return (code_points[:-1] * np.uint32(1021) + code_points[1:]) & np.uint32(
        (1 << _BIGRAM_HASH_BITS) - 1
    )


def load_vocabulary(path: str) -> dict[str, bytes | np.ndarray]:
    """Load a model file as `PieceEncoder` keyword arguments that can be broadcast.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the
    vocabulary size.
    """
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    vocab_size = processor.vocab_size()
    special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    piece_to_id = {
        processor.id_to_piece(i): i
        for i in range(vocab_size)
        if not any(f(i) for f in special_checks)
    }
    symbols = {
        char: vocab_size + ord(char) for piece in piece_to_id for char in piece
    } | piece_to_id
    merges = [
        (symbols[piece[:split]] << SYMBOL_BITS | symbols[piece[split:]], piece_id)
        for piece, piece_id in piece_to_id.items()
        for split in range(1, len(piece))
        if piece[:split] in symbols and piece[split:] in symbols
    ]
    pairs, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
    scores = np.array([processor.get_score(i) for i in range(vocab_size)])
    offsets, code_points = to_code_points(list(piece_to_id))
    vocabulary = {
        "model": model,
        "letters": np.array(
            [(ord(piece), i) for piece, i in piece_to_id.items() if len(piece) == 1]
        ),
        "neighbours": np.unique(
            np.delete(_hash_char_bigrams(code_points), offsets[1:-1] - 1)
        ),
        "pairs": pairs,
        "ranks": np.unique(-scores, return_inverse=True)[1][merged_ids],
        "pieces": merged_ids,
    }
    # Fail fast on an unsupported model type instead of waiting for a batch to fail validation.
    encoder = PieceEncoder(**vocabulary)
    sample_texts = ["".join(list(piece_to_id)[:2000]) + chr(sys.maxunicode)]
    encoder.check(sample_texts, *encoder.encode(sample_texts))
    return vocabulary


class PieceEncoder:
    """Batch encoder that produces the same token ids as sentencepiece, with EOS appended."""

    def __init__(
        self,
        model: bytes,
        letters: np.ndarray,
        neighbours: np.ndarray,
        **merges: np.ndarray,
    ) -> None:
        self.library = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._size = self.library.vocab_size()
        self._merger = PairMerger(**merges)
        self._symbols = np.arange(sys.maxunicode + 1, dtype=np.int32) + self._size
        self._symbols[letters[:, 0]] = letters[:, 1]
        self._is_cut = np.ones(1 << _BIGRAM_HASH_BITS, bool)
        self._is_cut[neighbours] = False
        self._byte_ids = np.array(
            [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return per-text offsets and the flattened token ids."""
        text_offsets, code_points = to_code_points(
            [self.library.normalize(text) for text in texts]
        )
        is_word_start = np.ones(len(code_points) + 1, bool)
        is_word_start[1:-1] = self._is_cut[_hash_char_bigrams(code_points)]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(word_offsets, code_points).dictionary_encode()

        byte_offsets, distinct_word_bytes = get_byte_buffers(words.dictionary)
        symbols = self._symbols[distinct_word_bytes.view(np.uint32)]
        offsets, ids = self._spell_out(*self._merger.merge(byte_offsets // 4, symbols))

        # Treat EOS as an extra dictionary word and insert it after the last word of each text.
        offsets = np.append(offsets, len(ids) + 1)
        ids = np.append(ids, self.library.eos_id())
        text_word_offsets = np.searchsorted(word_offsets, text_offsets)
        word_indices = np.insert(
            words.indices.to_numpy(), text_word_offsets[1:], len(words.dictionary)
        )
        lengths = np.diff(offsets)[word_indices]
        id_offsets = lengths_to_offsets(lengths)[
            text_word_offsets + np.arange(len(text_word_offsets))
        ]
        return (
            id_offsets,
            ids.astype(np.int32)[concat_ranges(offsets[word_indices], lengths)],
        )

    def _spell_out(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace out-of-vocabulary characters with UTF-8 byte pieces."""
        is_oov = symbols >= self._size
        code_points = (symbols[is_oov] - self._size).astype("<u4")
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_oov] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, token_counts)
        ids[ids >= self._size] = self._byte_ids[utf8]
        return lengths_to_offsets(token_counts)[offsets], ids

    def check(self, texts: list[str], offsets: np.ndarray, ids: np.ndarray) -> None:
        """Raise `ValueError` if sentencepiece encodes any of the texts to different ids."""
        expected = self.library.encode_as_numpy(texts, add_eos=True)
        for text, actual_ids, expected_ids in zip(
            texts, np.split(ids, offsets[1:-1]), expected
        ):
            if not np.array_equal(actual_ids, expected_ids):
                raise ValueError(
                    f"sentencepiece encodes a text of {len(text)} characters differently: the model"
                    " must be of the BPE type, with byte fallback and without user-defined pieces"
                )

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
        """Decode each sequence of token ids to text."""
        return [
            self.library.decode(sequence.tolist())
            for sequence in np.split(ids, offsets[1:-1])
        ]


def _annotate_with_encoder(
    docs: DataFrame,
    model: str | None,
    output_schema: str,
    batch_fn: Callable[[PieceEncoder, list[str]], list[pa.Array]],
) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(model or model_path())
    )

    def make_annotator():
        encoder = PieceEncoder(**vocabulary.value)
        return lambda texts: batch_fn(encoder, texts.to_pylist())

    return annotate(docs, output_schema, make_annotator)


def encode_pieces(
    docs: DataFrame, model: str | None = None, check: bool = True, decode: bool = False
) -> DataFrame:
    """Add the token `ids` of each row's full text and, optionally, their `decoded` text.

    `model` is the path of a model file on the driver. The ids always end with EOS, so a null or
    empty text encodes to EOS alone. With `check`, every batch is also encoded by sentencepiece, and
    any mismatch fails the job. Rows are independent, and there is no shuffle. Empty input returns
    no rows. Each text is held in memory in full, so task memory scales with the longest text.
    """

    def encode_batch(encoder: PieceEncoder, texts: list[str]) -> list[pa.Array]:
        encoded = encoder.encode(texts)
        if check:
            encoder.check(texts, *encoded)
        decoded = [pa.array(encoder.decode(*encoded), pa.string())] if decode else []
        return [to_list_array(*encoded), *decoded]

    output_schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return _annotate_with_encoder(docs, model, output_schema, encode_batch)


def pack_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add the token ids, without validation, as a binary `tokens` column for training shards."""

    def pack_batch(encoder: PieceEncoder, texts: list[str]) -> list[pa.Array]:
        offsets, ids = encoder.encode(texts)
        compact_ids = ids.astype(get_token_dtype(encoder.library.vocab_size()))
        return [to_binary_array(offsets, compact_ids).cast(pa.binary())]

    return _annotate_with_encoder(docs, model, "tokens binary", pack_batch)
