"""Exact substring deduplication across a corpus, using sharded suffix arrays.

Identical windows share an anchor (minimizer): the minimum hash of their fixed-length substrings.
Each text is split into overlapping chunks, one per run of windows with the same anchor, and chunks
are partitioned into shards by anchor. All occurrences of a window therefore land in one shard,
whose suffix array is built by external induced sorting. Adjacent suffixes with a common prefix of
at least one window are duplicates.

Two optimizations leave the result unchanged: chunks whose anchor occurs only once in the corpus are
not shuffled, and identical chunks are shuffled once with a count. An anchor too skewed for a single
shard is split by re-chunking with longer anchors, up to the full window length.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillhouse.llm.batches import (
    SLICE_BYTES,
    RangeHasher,
    flatten_to_bytes,
    concat_ranges,
    run_start_mask,
)
from tillhouse.llm.columns import content_hash, null_to_empty, row_key
from tillhouse.llm.induced_sort import SpillableAllocator, sort_suffixes
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    release_shuffles,
)
from tillhouse.sources.sizes import get_shuffle_partition_count

# Anchor length as a fraction of the window, per pass. Passes after the first split skewed anchors.
_ANCHOR_FRACTIONS = (0.32, 0.8, 1.0)
_MIN_SHARD_BYTES = 1 << 20


@dataclass(frozen=True)
class SuffixSortConfig:
    """Settings for substring deduplication.

    ``window`` is the minimum duplicate length in bytes; the other settings never affect the result.
    Each shard covers about ``shard_bytes`` of chunks, measured before deduplication, and its task
    keeps up to ``memory_bytes`` of arrays in memory. An anchor with more than
    ``pieces_per_anchor`` chunks is treated as skewed and split.
    """

    window: int = 200
    shard_bytes: int = 24 << 20
    memory_bytes: int = 96 << 20
    pieces_per_anchor: int = 8192


def remove_duplicate_substrings(
    docs: DataFrame, sorting: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id, n_bytes, spans, kept`` for each row.

    ``spans`` are the maximal half-open UTF-8 byte ranges covered by windows that also occur
    elsewhere, in the same row or another. Every occurrence is removed, and repeated rows count as
    duplicates regardless of their id. ``kept`` holds the remaining bytes, as binary because a span
    may end inside a character. Null text is treated as empty.
    """
    texts = docs.select(
        row_key(col("doc_id"), col("text")).alias("key"),
        null_to_empty(col("text")).cast("binary").alias("data"),
        lit(1).cast("long").alias("copies"),
    )
    spans_df = materialize_and_clean_up(
        _find_duplicate_spans, texts, sorting, _ANCHOR_FRACTIONS
    )
    release_shuffles(docs.sparkSession)
    # Bind the bytes to a lambda variable to avoid copying them for each gap.
    gaps_sql = """transform(array(data), bytes -> zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, length(bytes)),
        (first, end) -> string(substring(bytes, first + 1, end - first))))[0]"""
    return (
        texts.join(spans_df, "key", "left")
        .withColumn("spans", expr("coalesce(spans, array())"))
        .selectExpr(
            "key.id AS doc_id",
            "bigint(length(data)) AS n_bytes",
            "spans",
            f"binary(array_join({gaps_sql}, '')) AS kept",
        )
    )


def _find_duplicate_spans(
    texts: DataFrame, sorting: SuffixSortConfig, shares: tuple[float, ...]
) -> DataFrame:
    """Return ``key, spans`` for rows of ``texts`` (``key, data, copies``) with duplicate spans."""
    anchor_bytes = math.ceil(shares[0] * sorting.window)
    remaining_fractions = shares[1:]
    max_chunks = sorting.pieces_per_anchor if remaining_fractions else math.inf
    candidates_df = materialize_and_clean_up(
        _find_candidate_chunks, texts, sorting.window, anchor_bytes, max_chunks
    )
    release_shuffles(texts.sparkSession)
    chunk_data = expr("substring(data, start + 1, length)")
    chunks_df = materialize(
        texts.join(candidates_df, "key")
        .select("key", "data", "copies", inline("cuts"))
        .select("key", "start", "anchor", "crowded", "copies", chunk_data.alias("data"))
    )
    release_shuffles(texts.sparkSession)
    chunks_df = chunks_df.withColumn("piece", content_hash(col("data")))
    distinct_df = chunks_df.groupBy("crowded", "anchor", "data").agg(
        F.sum("copies").alias("copies")
    )
    distinct_df = distinct_df.withColumn("key", content_hash(col("data")))
    ranges_df = candidates_df.select(inline("cuts"))
    bytes_by_skew = dict(ranges_df.groupBy("crowded").agg(F.sum("length")).collect())

    spans_df = _sort_shards(
        distinct_df.filter("NOT crowded"), bytes_by_skew.get(False, 0), sorting
    )
    if bytes_by_skew.get(True):
        skewed_df = materialize(
            distinct_df.filter("crowded").select("key", "data", "copies")
        )
        spans_df = spans_df.union(
            _find_duplicate_spans(skewed_df, sorting, remaining_fractions).select(
                "key", inline("spans")
            )
        )
    spans_df = materialize(spans_df.toDF("piece", "first", "end"))
    matched_df = lookup_join(
        chunks_df.select("key", "start", "piece"), spans_df, ["piece"], "inner"
    )
    span = expr("struct(start + first AS start, start + end AS end)")
    return matched_df.groupBy("key").agg(
        _merge_spans(sort_array(collect_set(span))).alias("spans")
    )


def _find_candidate_chunks(
    texts: DataFrame, window: int, anchor_bytes: int, most: float
) -> DataFrame:
    """Return each key's chunk ranges (``cuts``) whose anchor occurs more than once.

    Anchors with more than ``most`` chunks are flagged as skewed (``crowded``).
    """

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["data"])
            # Blocks overlap by a window, so text of any length can be chunked in bounded memory.
            for block_start in range(0, len(data), SLICE_BYTES):
                block = data[block_start : block_start + SLICE_BYTES + window - 1]
                block_offsets = np.clip(offsets - block_start, 0, len(block))
                rows, starts, *rest = _split_into_chunks(
                    block, block_offsets, window, anchor_bytes, hasher
                )
                starts = (block_start + starts - offsets[rows]).astype(np.int32)
                columns = [
                    batch["key"].take(rows),
                    batch["copies"].take(rows),
                    starts,
                    *rest,
                ]
                yield pa.record_batch(columns, schema.names)

    chunk_columns = ["0 AS start", "0 AS length", "0L AS anchor", "false AS recurs"]
    schema = texts.selectExpr("key", "copies", *chunk_columns).schema.toNullable()
    ranges_df = materialize(texts.mapInArrow(chunk_texts, schema))
    anchor_counts_df = ranges_df.groupBy("anchor").agg(
        expr("sum(copies + int(recurs)) AS uses"), count("*").alias("pieces")
    )
    repeated_df = anchor_counts_df.filter("uses > 1").select(
        "anchor", (col("pieces") > most).alias("crowded")
    )
    return (
        lookup_join(ranges_df, materialize(repeated_df), ["anchor"], "inner")
        .groupBy("key")
        .agg(collect_set(struct("start", "length", "anchor", "crowded")).alias("cuts"))
    )


def _split_into_chunks(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    anchor_bytes: int,
    hasher: RangeHasher,
) -> tuple[np.ndarray, ...]:
    """Return each chunk's text index, start, length, anchor and whether the anchor recurs in it.

    A chunk contains at most ``window`` windows.
    """
    data = np.append(data, np.zeros(window, np.uint8))
    hashes = hasher(
        data, slice(len(data) - anchor_bytes + 1), slice(anchor_bytes, None)
    )
    anchors, covered = hashes, 1
    while (step := min(covered, window - anchor_bytes + 1 - covered)) > 0:
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = run_start_mask(anchors)
    boundaries[offsets] = boundaries[window_ends] = True
    boundaries = np.flatnonzero(boundaries)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    chunk_counts = np.where(
        boundaries[:-1] < window_ends[text_indices],
        -(-np.diff(boundaries) // window),
        0,
    )
    run_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = boundaries[run_indices] + window * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    last_starts = np.minimum(boundaries[run_indices + 1], starts + window) - 1
    anchor_entries = np.flatnonzero(hashes[covered - 1 :] == anchors)
    return (
        text_indices[run_indices],
        starts,
        (last_starts + window - starts).astype(np.int32),
        anchors[starts].view(np.int64),
        np.searchsorted(anchor_entries, last_starts, "right")
        > np.searchsorted(anchor_entries, starts, "right"),
    )


def _sort_shards(
    chunks_df: DataFrame, total_bytes: int, sorting: SuffixSortConfig
) -> DataFrame:
    """Repartition chunks by anchor and return ``key, start, end`` for each duplicate span.

    All windows in a chunk overlap, so each chunk has at most one span.
    """
    parallelism = min(
        get_shuffle_partition_count(chunks_df), total_bytes // _MIN_SHARD_BYTES
    )
    num_shards = max(1, parallelism, math.ceil(total_bytes / sorting.shard_bytes))
    return chunks_df.repartition(num_shards, "anchor").mapInArrow(
        lambda batches: _find_shard_duplicates(batches, sorting),
        "key binary, start int, end int",
    )


def _find_shard_duplicates(
    batches: Iterator[pa.RecordBatch], sorting: SuffixSortConfig
) -> Iterator:
    """Spill a shard to disk, sort its suffixes and yield its duplicate spans.

    Sorting is skipped for anchors whose chunks all have exact duplicates.
    """
    with tempfile.TemporaryFile() as spill_file:
        writer, pending_anchors = None, [np.zeros(0, np.int64)]
        for batch in batches:
            writer = writer or pa.ipc.new_file(spill_file, batch.schema)
            writer.write(batch)
            is_unique = batch["copies"].to_numpy() == 1
            pending_anchors.append(np.unique(batch["anchor"].to_numpy()[is_unique]))
            duplicates = batch.filter(~is_unique)
            lengths = np.diff(flatten_to_bytes(duplicates["data"])[1])
            yield _to_span_batch(duplicates["key"], np.zeros_like(lengths), lengths)
        if not len(anchors := np.concatenate(pending_anchors)):
            return
        writer.close()
        reader = pa.ipc.open_file(spill_file)

        def read_chunks() -> Iterator[pa.RecordBatch]:
            for batch in map(reader.get_batch, range(reader.num_record_batches)):
                yield batch.filter(np.isin(batch["anchor"].to_numpy(), anchors))

        yield from _find_suffix_array_duplicates(
            read_chunks, sorting.window, SpillableAllocator(sorting.memory_bytes)
        )


def _find_suffix_array_duplicates(
    read_chunks: Callable[[], Iterator[pa.RecordBatch]],
    window: int,
    allocator: SpillableAllocator,
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in chunks that occur once, using a suffix array over all chunks."""

    def iter_flattened_batches() -> (
        Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, slice]]
    ):
        position = 0
        for batch in read_chunks():
            data, offsets = flatten_to_bytes(batch["data"])
            yield batch, data, offsets, slice(
                position, position := position + len(data)
            )

    total_bytes = sum(len(data) for _, data, _, _ in iter_flattened_batches())
    text = allocator.zeros(total_bytes, np.uint8)
    is_valid_start = allocator.zeros(total_bytes, bool)
    for _, data, offsets, batch_slice in iter_flattened_batches():
        text[batch_slice] = data
        is_valid_start[batch_slice][
            concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
        ] = True
    is_duplicate = _duplicate_window_mask(text, is_valid_start, window, allocator)
    for batch, _, offsets, batch_slice in iter_flattened_batches():
        starts = np.flatnonzero(is_duplicate[batch_slice])
        boundaries = np.searchsorted(starts, offsets)
        rows = np.flatnonzero(
            (np.diff(boundaries) > 0) & (batch["copies"].to_numpy() == 1)
        )
        first = starts[boundaries[rows]] - offsets[rows]
        last = starts[boundaries[rows + 1] - 1] - offsets[rows]
        yield _to_span_batch(batch["key"].take(rows), first, last + window)


def _to_span_batch(
    keys: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.record_batch({"key": keys, **bounds})


def _duplicate_window_mask(
    text: np.ndarray,
    is_valid_start: np.ndarray,
    window: int,
    allocator: SpillableAllocator,
):
    """Return a mask of the byte positions where a duplicate window starts.

    Only windows that fit within their chunk, as marked by ``is_valid_start``, are considered.
    """
    suffix_array, lcp = sort_suffixes(text, window, allocator)
    is_duplicate = allocator.zeros(len(text), bool)
    group_offset, last_position, last_group = 0, 0, -1
    for start, end in allocator.chunks(len(text)):
        is_group_end = lcp[start:end] < window
        group_ids = group_offset + np.cumsum(is_group_end) - is_group_end
        is_full_window = is_valid_start.take(suffix_array[start:end])
        positions = np.append(last_position, suffix_array[start:end][is_full_window])
        window_groups = np.append(last_group, group_ids[is_full_window])
        match_indices = np.flatnonzero(window_groups[1:] == window_groups[:-1])
        is_duplicate[positions[match_indices]] = is_duplicate[
            positions[match_indices + 1]
        ] = True
        group_offset += int(is_group_end.sum())
        last_position = positions[-1]
        last_group = window_groups[-1]
    return is_duplicate


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both their starts and their ends must be sorted."""

    def merge(spans: Column) -> Column:
        first_spans = F.filter(
            spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
        )
        last_spans = F.filter(
            spans,
            lambda span, i: coalesce(
                span["end"] < get(spans, i + 1)["start"], lit(True)
            ),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return transform(array(spans), merge)[0]
