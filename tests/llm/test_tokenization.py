"""Tests for n-best segmentation against brute force and SentencePiece, and for round-trip decoding."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import row_multiset, data_dir, get_physical_plan, records
from tillhouse.llm.piece_lattice import Vocabulary, best_segmentations
from tillhouse.llm.queries import PIECE_MODEL, sentencepiece_nbest
from tillhouse.llm.tokenization import SentencePieceTokenizer, get_segmentation_ids

# Appending these bytes to a serialised model sets its type to unigram.
_UNIGRAM_MODEL_OVERRIDE = bytes([0x12, 2, 0x18, 1])


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return Vocabulary(model_path.read_bytes())


def _n_best_segmentations(vocabulary, texts, n):
    """Yield the n-best segmentations of each text as a list of (score, token IDs) pairs."""
    best_ids, scores, alternatives = best_segmentations(
        pa.array(texts, pa.string()), vocabulary, n
    )
    for ids, score, text_alternatives in zip(
        best_ids.to_pylist(), scores, alternatives, strict=True
    ):
        ranked = [(score, tuple(ids))]
        for alternative_score, edits in text_alternatives:
            alternative_ids = list(ids)
            for start, num_removed, inserted_ids in reversed(edits):
                alternative_ids[start : start + num_removed] = inserted_ids
            ranked.append((alternative_score, tuple(alternative_ids)))
        yield ranked


def _all_segmentations(vocabulary, text):
    if not text:
        yield 0.0, ()
    for end in range(1, len(text) + 1):
        piece_id = vocabulary.ids.get(text[:end].encode(), -1)
        if piece_id >= 0 or end == 1:
            ids = (
                [piece_id]
                if piece_id >= 0
                else vocabulary.byte_ids[list(text[0].encode())]
            )
            for score, suffix_ids in _all_segmentations(vocabulary, text[end:]):
                yield vocabulary.scores[piece_id] + score, (*ids, *suffix_ids)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("the rin.é\n🦩", min_size=1, max_size=10), max_size=4),
    st.integers(1, 9),
)
def test_n_best_matches_brute_force(vocabulary, texts, n):
    for text, actual in zip(
        texts, _n_best_segmentations(vocabulary, texts, n), strict=True
    ):
        candidates = sorted(_all_segmentations(vocabulary, f" {text}"), reverse=True)
        assert [score for score, _ in actual] == [score for score, _ in candidates[:n]]
        assert len(set(actual)) == len(actual) and set(actual) <= set(candidates)


def test_n_best_matches_sentencepiece(vocabulary, model_path):
    processor = SentencePieceProcessor(
        model_proto=model_path.read_bytes() + _UNIGRAM_MODEL_OVERRIDE
    )
    texts = ["the theory of everything", "Unbelievable, isn't it?", "a\tb café"]
    for text, actual in zip(texts, _n_best_segmentations(vocabulary, texts, 5)):
        assert [list(ids) for _, ids in actual] == processor.nbest_encode_as_ids(
            text, 5
        )


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text(), max_size=5))
def test_segmentations_decode_to_original_text(vocabulary, texts):
    for text, segmentations in zip(
        texts, _n_best_segmentations(vocabulary, texts, 3), strict=True
    ):
        ids = pa.array([ids for _, ids in segmentations], pa.list_(pa.int32()))
        assert set(vocabulary.decode(ids).to_pylist()) == {text}


def test_decoding_external_ids_matches_sentencepiece(vocabulary, model_path):
    processor = SentencePieceProcessor(model_file=str(model_path))
    sequences = [[1, *processor.encode("  Hello  wörld\n🦩"), 2], [0], [3 + 0xC3], []]
    actual = vocabulary.decode(
        pa.array([*sequences, [-5, 10**6, None], None])
    ).to_pylist()
    assert actual == [
        *map(processor.decode, sequences),
        processor.decode([0]) * 3,
        None,
    ]


def test_edge_case_and_long_texts_round_trip_in_spark(spark, model_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 5000),
        (2, " " * 300),
        (3, generate_text(1, 30_000)),
    ]
    tokenizer = SentencePieceTokenizer(spark, str(model_path))
    docs_df = create_corpus_df(spark, "documents", rows)
    encoded_df = docs_df.select(
        "text", tokenizer.encode(col("text"), 3).alias("encoding")
    )
    third_best_ids = get_segmentation_ids(col("encoding"), 2)
    decoded_df = encoded_df.select(
        "*",
        third_best_ids.alias("third"),
        tokenizer.decode(third_best_ids).alias("decoded"),
    )
    for row in records(decoded_df):
        encoding = row["encoding"]
        assert encoding["exact"] and row["third"] != encoding["ids"]
        assert row["decoded"] == (
            row["text"] if len(encoding["alternatives"]) == 2 else None
        )
        assert bool(encoding["ids"]) == bool(row["text"])


def test_encodes_sample_corpus_exactly_without_shuffle(spark):
    encoded_df = sentencepiece_nbest(spark, data_dir("sf0.001"))
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert set(row_multiset(encoded_df.select("exact"), "exact")) == {True}
