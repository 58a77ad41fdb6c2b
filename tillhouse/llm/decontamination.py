"""Find benchmark passages in documents with an Aho-Corasick automaton.

Texts are tokenized into ASCII-lowercased words and matched at word level. Every word n-gram of a
test item is a pattern, and an item with fewer than n words is a single pattern. Each document is
scanned once regardless of the number of patterns, and matches are mapped back to character offsets
in the original text. The scan requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.batches import IS_WORD_BYTE, sizes_to_offsets, token_spans
from tillhouse.llm.columns import row_key, unique_column_name
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.frames import union_all
from tillhouse.sources.scratch import materialize

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)
_NORMALIZATION_TABLE = bytes(
    byte if IS_WORD_BYTE[byte] else ord(" ") for byte in range(256)
).lower()
_UNKNOWN_WORD = "\0\0"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark test items and the criteria for flagging a document as contaminated.

    ``items`` has an ``item_id`` and the ``fields`` to search for, such as a question and an answer.
    A field with no words matches nothing. An item with a null id still matches but is omitted from
    ``item_ids``, and rows that share an id count as one item.

    An automaton uses about 160 bytes of memory per byte of item text. If the total text size exceeds
    ``bytes_per_automaton``, the items are sharded across multiple automata, with one scan per shard.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = 13
    contaminated_percent: int = 5
    bytes_per_automaton: int = 1536 << 10


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return contamination results for every row of ``docs``, including null or duplicate ids.

    ``spans`` holds the maximal runs of matched words as half-open word and character ranges, which
    cover ``n_hit`` of the text's ``n_words`` words. ``item_ids`` are sorted as strings. A null or
    empty text has no words and is never flagged, and an empty benchmark flags nothing.
    """
    annotated, matches_col = _with_matches(docs.select("doc_id", "text"), benchmark)
    return annotated.select(
        "doc_id",
        f"{matches_col}.*",
        _count_matched_words(annotated[matches_col]).alias("n_hit"),
        _is_contaminated(annotated[matches_col], benchmark).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Filter out contaminated rows, leaving all columns unchanged."""
    annotated, matches_col = _with_matches(docs, benchmark)
    return annotated.where(~_is_contaminated(annotated[matches_col], benchmark)).drop(
        matches_col
    )


def _count_matched_words(matches: Column) -> Column:
    span_lengths = transform(
        matches["spans"], lambda span: span["end_word"] - span["first_word"]
    )
    return aggregate(
        span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
    )


def _is_contaminated(matches: Column, benchmark: Benchmark) -> Column:
    threshold = greatest(matches["n_words"] * benchmark.contaminated_percent, lit(1))
    return _count_matched_words(matches) * 100 >= threshold


def _with_matches(docs: DataFrame, benchmark: Benchmark) -> tuple[DataFrame, str]:
    """Add a matches column to ``docs`` and return the DataFrame and the column name.

    With multiple shards, the earlier scans materialize only their matches and the last merges them.
    """
    items = benchmark.items.select(
        col("item_id").cast("string"), explode(array(*benchmark.fields)).alias("text")
    ).where("text IS NOT NULL")
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_bytes / benchmark.bytes_per_automaton)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    *prior_scanners, final_scanner = (
        _build_scanner(items.where(shard_id == n), benchmark.window_words)
        for n in range(num_shards)
    )

    matches_col = unique_column_name(docs, "matches")
    join_key = unique_column_name(docs, "row_key")
    null_matches = lit(None).cast(from_arrow_type(_MATCHES_TYPE))
    if not prior_scanners:
        return (
            docs.withColumn(matches_col, final_scanner("text", null_matches)),
            matches_col,
        )
    docs = docs.withColumn(join_key, row_key(col("doc_id"), col("text")))
    shard_matches = union_all(
        docs.select(join_key, scanner("text", null_matches).alias(matches_col))
        for scanner in prior_scanners
    )
    aggregations = (
        flatten(collect_set(field)).alias(field) for field in ("spans", "item_ids")
    )
    grouped_matches = (
        shard_matches.select(join_key, f"{matches_col}.*")
        .where("size(spans) > 0")
        .groupBy(join_key)
    )
    docs = lookup_join(
        docs,
        materialize(grouped_matches.agg(struct(*aggregations).alias(matches_col))),
        [join_key],
    )
    return (
        docs.withColumn(matches_col, final_scanner("text", matches_col)).drop(join_key),
        matches_col,
    )


def _build_scanner(items: DataFrame, window_words: int):
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in items.collect()]
    )

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def scan_for_items(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = _WordAutomaton(broadcast_items.value, window_words)
        for texts, prior_matches in batches:
            pairs = zip(
                texts.cast(pa.large_binary()), prior_matches.to_pylist(), strict=True
            )
            matches = [
                _scan(automaton, text.as_py() or b"", prior) for text, prior in pairs
            ]
            yield pa.array(matches, _MATCHES_TYPE)

    return scan_for_items


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _WordAutomaton:
    """Aho-Corasick automaton over item n-grams, with each word encoded as two characters.

    A single-character encoding would give the root one edge per word, and edge lookup is linear.
    The first and second characters come from disjoint alphabets, so only whole words can match.
    """

    def __init__(self, items: list[tuple], window_words: int) -> None:
        vocabulary = {
            word for _, text in items for word in _normalize_words(text.encode())
        }
        base = math.isqrt(len(vocabulary)) + 1
        self._letters = {
            word: chr(1 + word_id // base) + chr(1 + base + word_id % base)
            for word_id, word in enumerate(vocabulary)
        }
        self._automaton = ahocorasick.Automaton()
        self._further_ids: dict[str, set] = {}
        for item_id, text in items:
            if words := _normalize_words(text.encode()):
                self._add(item_id, words, min(window_words, len(words)))
        self._automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[int], list[int], set[str]]:
        """Return the start and end word indices of each n-gram match, and the matched item ids."""
        starts = []
        ends = []
        item_ids = set()
        encoded = self._spelt(words)
        for last_index, (ngram_size, item_id) in (
            self._automaton.iter(encoded) if self._letters else ()
        ):
            ends.append(last_index // 2 + 1)
            starts.append(ends[-1] - ngram_size)
            item_ids.add(item_id)
        for ngram in {
            encoded[2 * start : 2 * end]
            for start, end in zip(starts, ends, strict=True)
        }:
            item_ids.update(self._further_ids.get(ngram, ()))
        return starts, ends, item_ids - {None}

    def _add(self, item_id: str | None, words: list[bytes], ngram_size: int) -> None:
        encoded = self._spelt(words)
        payload = (ngram_size, item_id)
        for start in range(len(words) - ngram_size + 1):
            if (
                ngram := encoded[2 * start : 2 * (start + ngram_size)]
            ) in self._automaton:
                self._further_ids.setdefault(ngram, set()).add(item_id)
            else:
                self._automaton.add_word(ngram, payload)

    def _spelt(self, words: list[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat(_UNKNOWN_WORD)))


def _scan(automaton: _WordAutomaton, text: bytes, prior_matches: dict | None) -> dict:
    words = _normalize_words(text)
    matches = {"n_words": len(words), "spans": [], "item_ids": []} | (
        prior_matches or {}
    )
    match_starts, match_ends, item_ids = automaton.find(words)
    if not match_starts and not matches["spans"]:
        return matches

    data = np.frombuffer(text, np.uint8)
    byte_starts, byte_ends = token_spans(IS_WORD_BYTE[data], np.array([0, len(data)]))
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        [*match_starts, *(s["first_word"] for s in matches["spans"])],
        1,
    )
    np.add.at(
        coverage_deltas, [*match_ends, *(s["end_word"] for s in matches["spans"])], -1
    )
    merged_ranges = np.flatnonzero(
        np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
    ).reshape(-1, 2)
    char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
    spans = [
        (start, end, char_offsets[byte_starts[start]], char_offsets[byte_ends[end - 1]])
        for start, end in merged_ranges
    ]
    return matches | {
        "spans": [dict(zip(_SPAN_TYPE.names, span, strict=True)) for span in spans],
        "item_ids": sorted(item_ids.union(matches["item_ids"])),
    }
