"""Tests for embedding similarity edges and connected components against a brute-force baseline."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import create_corpus_df, min_component_ids, write_corpus
from tests.support import row_multiset, records
from tillhouse.llm.embedding_dedup import HyperplaneLshConfig, find_similar_vectors
from tillhouse.llm.queries import embedding_near_dedup


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_edges_and_components_match_brute_force_with_small_blocks(crowded_spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    angles = np.arange(8) * 0.4
    vectors = np.vstack(
        [
            centre + 0.3 * rng.normal(size=(60, 16)),
            [centre] * 12,
            [2 * centre],
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)]
            ),
            rng.normal(size=(40, 16)),
        ]
    ).astype(np.float32)
    normalized = _l2_normalize(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = min_component_ids(len(normalized), np.argwhere(adjacency))
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(normalized))
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *centre[1:]],
        [math.nan] * 16,
        [math.inf] * 16,
    ] * 2
    expected += [(n, 0, n, True) for n in range(500, 512)]
    low_dim_rows = [(600, [3e38, 1.0]), (600, [3e38, 1.0]), (None, [1e-40, 0.0])]
    expected += [(600, 2, 600, True), (600, 2, 600, True), (None, 2, 600, False)]
    rows = [
        *enumerate(vectors.tolist()),
        *enumerate(invalid_vectors, 500),
        *low_dim_rows,
    ]

    lsh_config = HyperplaneLshConfig(recall=0.999999, block_rows=16)
    result_df = find_similar_vectors(
        create_corpus_df(crowded_spark, "embeddings", rows), lsh_config
    )
    assert row_multiset(result_df) == Counter(expected)


def test_finds_pairs_just_above_threshold_and_none_below(spark, tmp_path):
    rng = np.random.default_rng(2)
    base, directions = (_l2_normalize(rng.normal(size=(600, 64))) for _ in range(2))
    orthogonal = _l2_normalize(
        directions - base * (base * directions).sum(axis=1, keepdims=True)
    )
    cosine = np.where(np.arange(600) < 500, 0.9001, 0.8999)[:, None]
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    corpus_dir = write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    dropped = [
        row
        for row in records(embedding_near_dedup(spark, corpus_dir))
        if not row["kept"]
    ]
    assert all(row["component_id"] == row["vec_id"] - 600 < 500 for row in dropped)
    assert len(dropped) >= 0.98 * 500


@pytest.mark.parametrize("vectors", [0, 10**4, 10**7, 10**10])
def test_meets_target_recall_across_corpus_sizes(vectors):
    num_tables, num_bits = HyperplaneLshConfig().shape(vectors)
    assert 1 - (1 - (1 - math.acos(0.9) / math.pi) ** num_bits) ** num_tables >= 0.995
    assert vectors / 2**num_bits <= 256


@pytest.mark.parametrize("vectors", [0, 10**7, 10**10])
def test_hash_tables_sharing_one_sketch_meet_target_recall(vectors):
    lsh_config = HyperplaneLshConfig()
    flipped_bits = (
        np.random.default_rng(3).random((20_000, lsh_config.planes))
        < math.acos(0.9) / math.pi
    )
    hamming_distances = (
        flipped_bits.astype(np.float32) @ lsh_config.table_planes(vectors).T
    )
    is_candidate = (hamming_distances == 0).any(axis=1) & (
        flipped_bits.sum(axis=1) <= lsh_config.radius()
    )
    assert is_candidate.mean() >= lsh_config.recall - 0.002


def test_threshold_of_one_uses_single_table_and_recall_of_one_is_rejected():
    assert HyperplaneLshConfig(threshold=1).shape(100) == (1, 8)
    with pytest.raises(ValueError, match="recall"):
        HyperplaneLshConfig(recall=1)
