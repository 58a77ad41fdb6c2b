"""Build a shard's suffix array and LCP array by induced sorting (SA-IS) in bounded memory.

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An S-type suffix
preceded by an L-type one is a leftmost S-type (LMS) suffix, also called a seed here. The sorted LMS
suffixes induce the order of all L-type suffixes in one ascending pass over a priority queue, and
those induce all S-type suffixes in a descending pass. LMS suffixes are sorted by naming the LMS
substrings and recursing on the names (Nong, Zhang and Chan, 2009). Longest common prefix (LCP)
lengths are induced in the same passes and propagated up through the recursion (Bingmann, Fischer
and Osipov, 2013).

Queues and arrays are processed in chunks and spill to disk once the memory budget is exhausted.
Spill files are memory-mapped, so a shard larger than memory causes paging but needs no more memory.
"""

from __future__ import annotations

import tempfile
import weakref
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import run_start_mask

_L, _S = 0, 1
# Code of the terminating sentinel. No suffix follows it, so it is never induced.
_SENTINEL = _S


class SpillableAllocator:
    """Allocate arrays in memory up to a budget, then spill to anonymous files on local disk."""

    def __init__(self, memory_bytes: int, chunk: int = 1 << 15) -> None:
        self.chunk = chunk
        self.spilled_bytes = 0
        self._free = memory_bytes

    def zeros(self, size: int, dtype) -> np.ndarray:
        """Allocate a zeroed array whose memory or file is released on garbage collection."""
        nbytes = size * np.dtype(dtype).itemsize
        if nbytes <= self._free:
            array = np.zeros(size, dtype)
            self._free -= nbytes
            weakref.finalize(array, self._give_back, nbytes)
            return array
        self.spilled_bytes += nbytes
        with tempfile.TemporaryFile() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def numbers(self, size: int, max_value: int) -> np.ndarray:
        """Allocate a zeroed integer array with a dtype wide enough for ``max_value``."""
        return self.zeros(size, np.int32 if max_value < 1 << 31 else np.int64)

    def chunks(self, size: int) -> list[tuple[int, int]]:
        """Return the half-open chunk ranges for an array of ``size`` elements."""
        return [
            (start, min(start + self.chunk, size))
            for start in range(0, size, self.chunk)
        ]

    def _give_back(self, size: int) -> None:
        self._free += size


class BucketQueue:
    """A disk-backed priority queue of (position, payload) entries, FIFO within a priority.

    Induced sorting never pushes below the last popped priority, and the number of entries per
    priority is known in advance. Each priority therefore has its own append-only region of one
    file. Pops read the file sequentially, in batches that stop at the first unfilled slot.
    """

    def __init__(
        self, counts: np.ndarray, max_value: int, allocator: SpillableAllocator
    ) -> None:
        self._tails = allocator.numbers(len(counts), max_value)
        size = 0
        for lo, hi in allocator.chunks(len(counts)):
            ends = size + np.cumsum(counts[lo:hi])
            self._tails[lo:hi], size = ends - counts[lo:hi], int(ends[-1])
        self.positions = allocator.numbers(size, max_value)
        self.payloads = allocator.numbers(size, max_value)
        self._filled = allocator.zeros(size + 1, bool)
        self._head, self._chunk = 0, allocator.chunk
        self._key_type = np.min_scalar_type(len(counts))

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, payloads: np.ndarray
    ) -> None:
        """Enqueue a batch of entries."""
        order = priorities.astype(self._key_type).argsort(kind="stable")
        priorities = priorities.take(order)
        offsets = np.arange(len(order))
        offsets -= np.maximum.accumulate(offsets * run_start_mask(priorities))
        slots = self._tails.take(priorities) + offsets
        self._tails[priorities] = slots + 1
        self.positions[slots] = positions.take(order)
        self.payloads[slots] = payloads.take(order)
        self._filled[slots] = True

    def pops(self) -> Iterator[tuple[int, int]]:
        """Pop batches in ascending priority order until empty, yielding each batch's rank range."""
        while self._filled[start := self._head]:
            lookahead = self._filled[start : start + self._chunk]
            self._head += int(lookahead.argmin()) or len(lookahead)
            yield start, self._head


def sort_suffixes(
    data: np.ndarray, max_lcp: int, allocator: SpillableAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its successor, capped at ``max_lcp``."""
    size = len(data)
    padded = allocator.zeros(size + max_lcp, np.uint8)
    symbols = allocator.zeros(size + 1, np.int16)
    for lo, hi in allocator.chunks(size):
        padded[lo:hi], symbols[lo:hi] = data[lo:hi], data[lo:hi] + np.int16(1)
    text = _ShardText(sliding_window_view(padded, max_lcp), size, max_lcp)
    suffix_array, lcp = _RecursionLevel(
        symbols, 257, None, text, allocator
    ).sorted_suffixes()
    return suffix_array[1:], lcp[1:]


@dataclass(frozen=True)
class _ShardText:
    """The shard's bytes, used to compute LCPs at bucket boundaries by direct comparison."""

    windows: np.ndarray
    size: int
    cap: int

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = self.windows[left] != self.windows[right]
        lcp = mismatches.argmax(axis=1)
        lcp[(lcp == 0) & ~mismatches[:, 0]] = self.cap
        return np.minimum(lcp, self.size - np.maximum(left, right))


class _RangeMinTable:
    """An append-only sparse table for range minimum queries (RMQ) over LCP values."""

    def __init__(self, size: int, max_lcp: int, allocator: SpillableAllocator) -> None:
        self._size = size
        self._cells = allocator.zeros(
            size.bit_length() * size, np.min_scalar_type(max_lcp)
        )
        self._rows = list(self._cells.reshape(-1, size))
        self._known, self._built = 1, 0

    def extend(self, values: np.ndarray) -> None:
        """Append values. The sequence starts with a 0."""
        self._rows[0][self._known : self._known + len(values)] = values
        self._known += len(values)

    def least(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum of each range (left, right], building the table lazily."""
        if right.max() >= self._built:
            hi = self._known
            for level, row in enumerate(self._rows[1 : hi.bit_length()]):
                half, prev_row = 1 << level, self._rows[level]
                lo = max(self._built, half)
                np.minimum(
                    prev_row[lo:hi], prev_row[lo - half : hi - half], out=row[lo:hi]
                )
            self._built = hi
        level = np.frexp(right - left)[1].astype(np.int64) - 1
        row = level * self._size
        head = self._cells.take(row + left + (1 << level))
        tail = self._cells.take(row + right)
        return np.minimum(head, tail)


class _RecursionLevel:
    """One level of the SA-IS recursion, over a string terminated by a unique symbol 0.

    ``origins`` maps its positions to byte offsets in the original text. Symbols are overwritten in
    place with codes (2 * symbol + suffix type), which define the bucket order. LCPs are measured in
    bytes of the original text at every level.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        alphabet_size: int,
        origins: np.ndarray | None,
        text: _ShardText,
        allocator: SpillableAllocator,
    ) -> None:
        self._codes = symbols
        self._buckets = 2 * alphabet_size
        self._origins = origins
        self._text = text
        self._space = allocator
        self._size = len(symbols)
        next_code = np.array([1], symbols.dtype)
        for lo, hi in reversed(allocator.chunks(self._size)):
            chunk = np.append(symbols[lo:hi], next_code >> 1)
            is_s_type = np.append(chunk[1:] > chunk[:-1], next_code & 1)
            type_known = np.append(chunk[1:] != chunk[:-1], True)
            known_idx = np.where(type_known, np.arange(len(chunk)), len(chunk))
            symbols[lo:hi] = (
                2 * chunk[:-1]
                + is_s_type[np.minimum.accumulate(known_idx[::-1])[:0:-1]]
            )
            next_code = symbols[lo : lo + 1]

    def sorted_suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return this level's suffix array and each suffix's LCP with its successor."""
        names_are_unique = self._origins is not None and self._buckets == 2 * self._size
        if names_are_unique or self._size == 1:
            return self._sorted_by_first_symbol()
        return self._induce(self._sorted_seeds(), with_prefixes=True)

    def _sorted_by_first_symbol(self) -> tuple[np.ndarray, np.ndarray]:
        order, lcp = (self._space.numbers(self._size, self._size) for _ in range(2))
        for lo, hi in self._space.chunks(self._size):
            order[self._codes[lo:hi] >> 1] = np.arange(lo, hi)
        for lo, hi in self._space.chunks(self._size - 1):
            lcp[lo:hi] = self._compare(order[lo:hi], order[lo + 1 : hi + 1])
        return order, lcp

    def _sorted_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        lms = self._seeds()
        names, alphabet_size = self._name_substrings(lms)
        origins = self._space.numbers(len(lms), self._text.size)
        for lo, hi in self._space.chunks(len(lms)):
            origins[lo:hi] = self._origin(lms[lo:hi])
        order, lcp = _RecursionLevel(
            names, alphabet_size, origins, self._text, self._space
        ).sorted_suffixes()
        for lo, hi in self._space.chunks(len(lms)):
            order[lo:hi] = lms.take(order[lo:hi])
        return order, lcp

    def _seeds(self) -> np.ndarray:
        lms = self._space.numbers(self._size // 2, self._size)
        count = 0
        for lo, hi in self._space.chunks(self._size - 1):
            types = self._codes[lo : hi + 1] & 1
            offsets = np.flatnonzero(types[1:] > types[:-1])
            lms[count : count + len(offsets)] = offsets + (lo + 1)
            count += len(offsets)
        return lms[:count]

    def _name_substrings(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks."""
        order, _ = self._induce((lms, lms), with_prefixes=False)
        lms_ids = self._space.numbers(self._size, self._size)
        for lo, hi in self._space.chunks(len(lms)):
            lms_ids[lms[lo:hi]] = np.arange(lo, hi) + 1
        names = self._space.numbers(len(lms), self._size + 1)
        last_name, prev_idx = 0, len(lms) - 1
        for lo, hi in self._space.chunks(self._size - 1):
            chunk_ids = lms_ids.take(order[lo + 1 : hi + 1])
            indices = np.append(prev_idx, chunk_ids[chunk_ids > 0] - 1)
            starts = lms.take(indices)
            differs = self._substrings_differ(
                starts, lms.take(indices + 1, mode="clip") - starts
            )
            names[indices[1:]] = last_name + np.cumsum(differs)
            last_name = last_name + int(differs.sum())
            prev_idx = indices[-1]
        return names, last_name + 1

    def _substrings_differ(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return whether each substring, including its end symbol, differs from its predecessor."""
        differs = lengths[1:] != lengths[:-1]
        pairs = np.flatnonzero(~differs)
        left = starts[pairs]
        right = starts[pairs + 1]
        offsets = lengths[pairs]
        while len(pairs):
            mismatches = self._codes.take(left + offsets) != self._codes.take(
                right + offsets
            )
            differs[pairs[mismatches]] = True
            active = np.flatnonzero(~mismatches & (offsets > 0))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            offsets = offsets[active] - 1
        return differs

    def _induce(
        self, lms_entries: tuple[np.ndarray, np.ndarray], with_prefixes: bool
    ) -> tuple:
        """Run both induction passes. Input and output are (positions, LCPs with the successor)."""
        codes = self._codes
        allocator = self._space
        max_code = self._buckets - 1
        counts = allocator.numbers(self._buckets, self._size)
        one = counts.dtype.type(1)
        for lo, hi in allocator.chunks(self._size):
            np.add.at(counts, codes[lo:hi], one)
        s_queue = BucketQueue(counts[::-1], self._size, allocator)
        counts[_S::2] = 0
        positions, payloads = lms_entries
        for lo, hi in allocator.chunks(len(positions)):
            np.add.at(counts, codes.take(positions[lo:hi]), one)

        # For entries that are not induced, the payload is the LCP with the preceding entry.
        l_queue = BucketQueue(counts, self._size, allocator)
        for lo, hi in allocator.chunks(len(positions)):
            lcp = payloads[np.arange(lo - 1, hi - 1)]
            l_queue.push(codes.take(positions[lo:hi]), positions[lo:hi], lcp)
        self._pass(l_queue, _L, with_prefixes)
        for lo, hi in reversed(allocator.chunks(len(l_queue.positions))):
            chunk_codes = codes.take(l_queue.positions[lo:hi])
            ranks = np.flatnonzero(
                (chunk_codes & 1 == _L) | (chunk_codes == _SENTINEL)
            )[::-1]
            lcp = l_queue.payloads.take(ranks + (lo + 1), mode="clip")
            s_queue.push(
                max_code - chunk_codes.take(ranks),
                l_queue.positions.take(ranks + lo),
                lcp,
            )
        del l_queue
        self._pass(s_queue, _S, with_prefixes)
        return s_queue.positions[::-1], s_queue.payloads[::-1]

    def _pass(self, queue: BucketQueue, induced_type: int, with_prefixes: bool) -> None:
        """Pop each suffix i and push i - 1 if it has ``induced_type``, with i's rank as payload."""
        size = len(queue.positions)
        rmq = (
            _RangeMinTable(size, self._text.cap, self._space) if with_prefixes else None
        )
        last_payload = queue.payloads[:1]
        for lo, hi in queue.pops():
            if rmq and (start := max(lo, 1)) < hi:
                payloads = np.concatenate([last_payload, queue.payloads[start:hi]])
                positions = queue.positions[start - 1 : hi]
                last_payload = payloads[-1:]
                lcp = self._prefixes(positions, payloads, induced_type, rmq)
                queue.payloads[start:hi] = lcp
                rmq.extend(lcp)
            prev_positions = queue.positions[lo:hi] - 1
            prev_codes = self._codes.take(prev_positions)
            induced = (
                (prev_codes & 1 == induced_type) & (prev_positions >= 0)
            ).nonzero()[0]
            if len(induced):
                prev_codes = prev_codes.take(induced)
                priorities = (
                    prev_codes if induced_type == _L else self._buckets - 1 - prev_codes
                )
                queue.push(priorities, prev_positions.take(induced), induced + lo)

    def _prefixes(
        self,
        positions: np.ndarray,
        payloads: np.ndarray,
        induced_type: int,
        rmq: _RangeMinTable,
    ) -> np.ndarray:
        """Return the LCP of each popped entry with the preceding entry.

        Two suffixes induced into the same bucket share their first symbol. Their LCP is that
        symbol's byte length plus the minimum LCP between the ranks that induced them.
        """
        codes = self._codes.take(positions)
        lcp = payloads[1:].copy()
        same_bucket = codes[1:] == codes[:-1]
        if len(induced := (same_bucket & (codes[1:] & 1 == induced_type)).nonzero()[0]):
            tail_lcp = rmq.least(payloads.take(induced), lcp.take(induced))
            symbol_bytes = self._symbol_bytes(positions.take(induced))
            lcp[induced] = np.minimum(symbol_bytes + tail_lcp, self._text.cap)
        if len(boundaries := (~same_bucket).nonzero()[0]):
            lcp[boundaries] = self._compare(
                positions.take(boundaries), positions.take(boundaries + 1)
            )
        return lcp

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._text.common(self._origin(left), self._origin(right))

    def _origin(self, positions: np.ndarray) -> np.ndarray:
        return positions if self._origins is None else self._origins.take(positions)

    def _symbol_bytes(self, positions: np.ndarray) -> np.ndarray:
        return self._origin(positions + 1) - self._origin(positions)
