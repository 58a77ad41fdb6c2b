"""Tests for ProbMinHash estimates and near-duplicate clusters against reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    min_component_ids,
    generate_text,
    split_words,
)
from tests.support import row_multiset
from tillhouse.llm.batches import RangeHasher
from tillhouse.llm.near_dedup import MinHashConfig, find_near_duplicates
from tillhouse.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    find_spanning_edges,
    weighted_shingles,
)

_REPETITIVE_TEXTS = st.lists(st.sampled_from("aB"), max_size=30).map(" ".join)


def _count_shingles(text):
    words = split_words(text)
    shingles = [tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))]
    return Counter(shingles if words else [text or ""])


def _reference_similarity(x, y):
    if not (shared := x.keys() & y.keys()):
        return 0
    x_weights, y_weights = (
        np.array([counts[j] for j in x.keys() | y.keys()]) for counts in (x, y)
    )
    return round(
        sum(1 / np.maximum(x_weights / x[i], y_weights / y[i]).sum() for i in shared),
        12,
    )


def _expected_clusters(texts):
    counts = [_count_shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if _reference_similarity(counts[a], counts[b]) >= 0.8
    ]
    return min_component_ids(len(texts), edges)


def _build_shingles(*texts):
    return weighted_shingles(pa.array(texts, pa.string()), 5, RangeHasher())


@settings(deadline=None, database=None)
@given(_REPETITIVE_TEXTS, _REPETITIVE_TEXTS)
def test_sort_based_probability_jaccard_matches_reference(first, second):
    expected = _reference_similarity(_count_shingles(first), _count_shingles(second))
    assert probability_jaccard(_build_shingles(first, second), 0, 1) == pytest.approx(
        expected
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(_REPETITIVE_TEXTS, min_size=2, max_size=12))
def test_spanning_edges_give_same_components_as_brute_force(suffixes):
    texts = [f"{generate_text(0, 60)} {suffix}" for suffix in suffixes]
    edges = find_spanning_edges(_build_shingles(*texts), np.arange(len(texts)), 0.8)
    assert min_component_ids(len(texts), edges) == _expected_clusters(texts)
    assert len(edges) < len(texts)


def test_signatures_estimate_weighted_rather_than_set_similarity():
    line = generate_text(1, 12)
    suffix = generate_text(2, 60)
    texts = f"{line} {line} {suffix}", f"{line} " * 12 + suffix
    assert _count_shingles(texts[0]).keys() == _count_shingles(texts[1]).keys()
    signature_a, signature_b = compute_signatures(_build_shingles(*texts), 4000)
    expected = _reference_similarity(*map(_count_shingles, texts))
    assert expected < 0.7 and np.mean(signature_a == signature_b) == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", generate_text(3, 2000), None, generate_text(4, 9)]
    unbatched_signatures = [
        compute_signatures(_build_shingles(text), 125)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(_build_shingles(*texts), 125), unbatched_signatures
    )


def test_clusters_match_brute_force_with_small_blocks(crowded_spark):
    base = generate_text(5, 150)
    passage = generate_text(6, 60)
    chain_words = generate_text(7, 200).split()
    long_text = generate_text(8, 4000)
    threshold_text = generate_text(9, 44)
    texts = [
        *[base] * 8,
        *(replace_random_words(base, seed, 1 + seed % 5) for seed in range(25)),
        *(f"{passage} {generate_text(100 + n, 3 + n)}" for n in range(16)),
        *(" ".join(chain_words[8 * n : 8 * n + 100]) for n in range(6)),
        *(
            long_text,
            replace_random_words(long_text, 1, 30),
            f"{long_text[:8000]} {generate_text(10, 3000)}",
        ),
        *(
            threshold_text,
            f"{threshold_text} {generate_text(11, 10)}",
            "Short text.",
            "SHORT, text",
            "short",
        ),
        *(generate_text(200 + n, 50) for n in range(10)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = create_corpus_df(crowded_spark, "documents", rows)
    result_df = find_near_duplicates(docs, MinHashConfig(block_rows=5))

    clusters = _expected_clusters([text for _, text in rows])
    expected = [
        (row[0], rows[cluster][0], row == rows[cluster])
        for row, cluster in zip(rows, clusters)
    ]
    assert row_multiset(result_df) == Counter(expected)
    assert clusters[texts.index(threshold_text) + 1] == texts.index(threshold_text)
