"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020). Shingles are weighted by occurrence count. If no shingle repeats, the
probability Jaccard of two texts equals the standard Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    IS_WORD_BYTE,
    RangeHasher,
    sizes_to_offsets,
    flatten_to_bytes,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    token_spans,
)

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class Shingles:
    """The sorted, distinct shingle hashes of each text in a batch, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_id: int) -> slice:
        """Return the slice of ``hashes`` and ``weights`` that belongs to one text."""
        return slice(self.bounds[text_id], self.bounds[text_id + 1])


def weighted_shingles(
    texts: pa.Array, shingle_size: int, hasher: RangeHasher
) -> Shingles:
    """Hash and count the word shingles of each text.

    A text with fewer than ``shingle_size`` words yields a single shingle, hashed from its words,
    or from its raw bytes if it has no words.
    """
    data, byte_offsets = flatten_to_bytes(texts)
    starts, ends = token_spans(IS_WORD_BYTE[data], byte_offsets)
    word_hashes = np.append(
        hasher(_LOWERCASE_TABLE[data], starts, ends), np.zeros(shingle_size, np.uint64)
    )
    word_offsets = np.searchsorted(starts, byte_offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, 1)
    shingle_starts = concat_ranges(word_offsets[:-1], n_shingles)
    n_available = np.repeat(n_words, n_shingles)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for i in range(shingle_size):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[shingle_starts + i] * (
            i < n_available
        )
    shingle_offsets = sizes_to_offsets(n_shingles)
    if len(wordless := np.flatnonzero(n_words == 0)):
        hashes[shingle_offsets[wordless]] = hasher(
            data, byte_offsets[wordless], byte_offsets[wordless + 1]
        )

    for text_hashes in np.split(hashes, shingle_offsets[1:-1]):
        text_hashes.sort()
    is_run_start = np.append(run_start_mask(hashes), True)
    is_run_start[shingle_offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, shingle_offsets),
    )


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the earliest-arriving shingle hash per slot.

    Each shingle generates a Poisson process, seeded by its hash, with a rate equal to its weight.
    Each arrival is assigned to a random slot. A shingle is pruned once its arrival time reaches the
    largest slot minimum of its text, so a long text needs little more than one draw per shingle
    instead of ``n_slots``.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    text_ids, hashes, weights = (
        offsets_to_segment_ids(shingles.bounds),
        shingles.hashes,
        shingles.weights,
    )
    last_arrival, seeds = np.zeros(len(hashes)), mix64(hashes)
    n_drawn = 0
    while len(text_ids):
        # Short texts have few shingles that each need many arrivals, so grow the batch of draws.
        batch_size = 1 + n_drawn // 2
        bits = mix64(
            seeds
            + GOLDEN_RATIO_64
            * np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        interarrival_times = -np.log(((bits >> np.uint64(24)) + 0.5) / (1 << 40))
        times = last_arrival + np.cumsum(interarrival_times, axis=0) / weights
        slots = (bits & np.uint64(0xFFFFFF)).astype(np.int64) * n_slots >> 24
        flat_slots = text_ids * n_slots + slots
        np.minimum.at(min_times, flat_slots.ravel(), times.ravel())
        min_indices = np.nonzero(min_times[flat_slots] == times)
        signatures[flat_slots[min_indices]] = hashes[min_indices[1]]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, n_slots).max(axis=1)[text_ids]
        )
        text_ids, hashes, weights, seeds, last_arrival = (
            values[active] for values in (text_ids, hashes, weights, seeds, times[-1])
        )
        n_drawn += batch_size
    return signatures.reshape(n_texts, n_slots)


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts with shingle weights x and y.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    With shingles sorted by x / y, the maximum is the y term for j < i and the x term for j >= i.
    """
    left_slice = shingles.of(left)
    right_slice = shingles.of(right)
    _, left_indices, right_indices = np.intersect1d(
        shingles.hashes[left_slice],
        shingles.hashes[right_slice],
        assume_unique=True,
        return_indices=True,
    )
    x = shingles.weights[left_slice][left_indices]
    y = shingles.weights[right_slice][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = shingles.weights[left_slice].sum() - (np.cumsum(x) - x)
    y_prefix_sum = shingles.weights[right_slice].sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def find_spanning_edges(
    shingles: Shingles, components: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the edges needed to connect all similar texts, given the known ``components``.

    An inverted index gives the fractions a and b of two texts' weights that fall on shared
    shingles. Their similarity is at most 1 / (1/a + 1/b - 1), so it is computed exactly only when
    this upper bound meets the threshold.
    """
    threshold -= (
        1e-9  # Floating-point error can put an exact tie just below the threshold.
    )
    _, components, sizes = np.unique(
        components, return_inverse=True, return_counts=True
    )
    text_ids = offsets_to_segment_ids(shingles.bounds)
    norm_weights = shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
    postings = np.argsort(shingles.hashes)
    sorted_hashes = shingles.hashes[postings]
    # Skip the anchor's component: any edge into it is found from the other endpoint.
    anchor, edges = np.argmax(sizes[components]), []
    for left in range(len(components)):
        if components[left] == components[anchor]:
            continue
        left_slice = shingles.of(left)
        starts = np.searchsorted(sorted_hashes, shingles.hashes[left_slice])
        counts = (
            np.searchsorted(sorted_hashes, shingles.hashes[left_slice], "right")
            - starts
        )
        matches = postings[concat_ranges(starts, counts)]
        a = np.bincount(
            text_ids[matches],
            np.repeat(norm_weights[left_slice], counts),
            len(components),
        )
        b = np.bincount(text_ids[matches], norm_weights[matches], len(components))
        is_candidate = (a * b > threshold * (a + b - a * b)) & (
            components != components[left]
        )
        for right in np.flatnonzero(is_candidate):
            is_disconnected = components[right] != components[left]
            if (
                is_disconnected
                and probability_jaccard(shingles, left, right) >= threshold
            ):
                components[components == components[right]] = components[left]
                edges.append((left, right))
    return np.array(edges, np.int64).reshape(-1, 2)
