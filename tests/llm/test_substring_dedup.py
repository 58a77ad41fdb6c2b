"""Tests for induced suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    create_corpus_df,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import records
from tillhouse.llm import queries_sql
from tillhouse.llm.batches import SLICE_BYTES
from tillhouse.llm.induced_sort import SpillableAllocator, sort_suffixes
from tillhouse.llm.queries import suffix_array_dedup
from tillhouse.llm.substring_dedup import SuffixSortConfig, remove_duplicate_substrings

_SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=90).map(bytes)


@settings(deadline=None, database=None, max_examples=60)
@given(
    _SMALL_ALPHABET_BYTES | st.binary(max_size=256),
    st.integers(1, 4),
    st.sampled_from([1, 7, 200, 300]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, max_lcp):
    data = pattern * repeats
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), max_lcp, SpillableAllocator(1 << 20, chunk=13)
    )
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]])) for a, b in pairwise(expected)
    ]
    assert suffix_array.tolist() == expected
    assert lcp.tolist()[:-1] == [min(length, max_lcp) for length in expected_lcp]


def test_sort_spills_to_disk_when_shard_exceeds_memory():
    data = (generate_text(1, 20_000) * 2).encode()
    allocator = SpillableAllocator(memory_bytes=4096, chunk=256)
    tracemalloc.start()
    suffix_array, _ = sort_suffixes(np.frombuffer(data, np.uint8), 20, allocator)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(data) < allocator.spilled_bytes / 20
    assert sorted(suffix_array) == list(range(len(data)))
    assert all(
        data[a : a + 300] <= data[b : b + 300]
        for a, b in pairwise(suffix_array.tolist())
    )


def test_query_matches_sql_on_edge_cases(spark, tmp_path):
    ascii_text = generate_text(2, 400).encode("ascii", "ignore").decode()
    exact, short, left, right = (ascii_text[n : n + 200] for n in (0, 300, 600, 900))
    base = generate_text(3, 300)
    passage = generate_text(4, 60)
    texts = [
        *(f"<{exact}>", f"[{exact}]", f"<{short[1:]}>", f"[{short[1:]}]"),
        *(left, right, left + right, f"{left}|{right}"),
        *(ascii_text[1200:1350], ascii_text[1350:1500], ascii_text[1200:1500]),
        *("a" * 200, "b" * 201, "xy" * 2000, f"{passage} once more: {passage}"),
        *(
            base,
            base,
            replace_random_words(base, 1, 3),
            f"é{generate_text(5, 50)}é",
            f"ĩ{generate_text(5, 50)}è",
            generate_text(6, 900),
        ),
    ]
    input_dir = write_corpus(tmp_path, documents=[*enumerate(texts), *EDGE_CASE_ROWS])
    assert_matches_sql(
        suffix_array_dedup(spark, input_dir), input_dir, queries_sql.SUFFIX_ARRAY_DEDUP
    )


def test_finds_duplicates_across_slice_boundaries(spark):
    text = Random(1).randbytes(1_500_000).hex()
    boundary_offsets = enumerate([0, 1, 100, 199, 200], start=1)
    spans = [
        (n * SLICE_BYTES - offset, n * SLICE_BYTES - offset + 200)
        for n, offset in boundary_offsets
    ]
    rows = [(0, text), *((1, f"<{text[start:end]}>") for start, end in spans)]
    actual = (
        remove_duplicate_substrings(create_corpus_df(spark, "documents", rows))
        .filter("doc_id = 0")
        .first()
    )
    assert [tuple(span) for span in actual.spans] == spans
    assert len(actual.kept) == len(text) - 200 * len(spans)


def test_matches_brute_force_with_skewed_anchors_and_spilled_shards(crowded_spark):
    base = generate_text(7, 60)
    passage = generate_text(8, 6)
    window = 20
    rows = [
        *((n, replace_random_words(base, n, 4)) for n in range(15)),
        *(
            (n, f"{generate_text(n, 5)} {passage} {generate_text(-n, 5)}")
            for n in range(15, 60)
        ),
        *EDGE_CASE_ROWS,
    ]
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        t[n : n + window] for t in texts for n in range(len(t) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        starts = [n for n in range(len(text)) if ngram_counts[text[n : n + window]] > 1]
        duplicate_offsets = {
            n for start in starts for n in range(start, start + window)
        }
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_offsets.__contains__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for n, byte in enumerate(text) if n not in duplicate_offsets
        )
        expected[
            doc_id, tuple((run[0], run[-1] + 1) for run in runs), deduplicated
        ] += 1

    config = SuffixSortConfig(
        window, shard_bytes=10_000, memory_bytes=0, pieces_per_anchor=6
    )
    actual = records(
        remove_duplicate_substrings(
            create_corpus_df(crowded_spark, "documents", rows), config
        )
    )
    assert expected == Counter(
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in actual
    )
