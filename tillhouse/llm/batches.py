"""Task-side Arrow batch utilities: slicing by size, grouping by key and byte-range hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

# Lookup table of word bytes: ASCII letters, digits and all bytes of non-ASCII characters.
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield each batch in slices of about ``slice_bytes`` bytes, never splitting a text."""
    for texts in batches:
        starts = np.flatnonzero(
            run_start_mask(flatten_to_bytes(texts)[1][:-1] // slice_bytes)
        )
        for start, end in pairwise([*starts.tolist(), len(texts)]):
            yield texts[start:end]


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal numeric ``keys``."""
    group_slices, group_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.any([run_start_mask(column) for column in key_columns], axis=0)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            key = [column[start] for column in key_columns]
            if group_slices and key != group_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:end])
            group_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64s, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def token_spans(
    byte_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of same-class byte runs within each text, skipping class 0."""
    boundaries = np.append(run_start_mask(byte_classes), True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    return boundaries[token_indices], boundaries[token_indices + 1]


class RangeHasher:
    """Compute polynomial hashes of any number of byte ranges from a single prefix sum."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ):
        if len(data) >= len(self._powers):
            inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
            self._powers = np.cumprod(np.full(len(data) + SLICE_BYTES, GOLDEN_RATIO_64))
            self._inverses = np.cumprod(np.full(len(data) + SLICE_BYTES, inverse))
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            (data + np.uint16(1)) * self._powers[: len(data)], out=prefix_sums[1:]
        )
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])
