"""Cluster near-duplicate documents with ProbMinHash signatures, LSH banding and exact verification.

Texts whose signatures match on a band share a bucket, and are linked if their exact probability
Jaccard similarity meets the threshold. Clusters are the connected components of that graph.

Bucket sizes are not capped, but the pairs in a large bucket are never materialized. Identical texts
are deduplicated first. Each text is then compared within one block of its largest bucket, together
with that bucket's pivot, which connects large sets of near duplicates in linear time. Finally,
buckets that still contain several clusters are compared exhaustively in tiles, skipping pairs
within the bucket's largest cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
)

from tillhouse.llm.batches import RangeHasher, mix64, iter_text_slices
from tillhouse.llm.columns import (
    content_hash,
    null_to_empty,
    row_key,
    unique_column_name,
)
from tillhouse.llm.probminhash import (
    compute_signatures,
    find_spanning_edges,
    weighted_shingles,
)
from tillhouse.llm.tiles import (
    TILE_KEYS,
    node_block_id,
    replicate_to_tiles,
    assign_group_ids,
    map_tiles,
)
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.skew import apply_bloom_filter, lookup_join
from tillhouse.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    release_shuffles,
)


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for MinHash locality-sensitive hashing (LSH).

    With 25 bands of 5 hashes, a pair with similarity 0.8 shares a bucket with probability 0.99995.
    A block holds about ``block_bytes`` of text, and at most about ``block_rows`` texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    block_bytes: int = 2 << 20
    block_rows: int = 256


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, kept`` for each row; ``class_id`` is its cluster's minimum id.

    Matching ignores ASCII case and punctuation. A text shorter than one shingle matches texts with
    the same words, and a text with no words matches only identical texts. Null text is treated as
    empty. The row key includes the text, so ids may be duplicated or null. In each cluster, the
    text with the minimum id (nulls last) is marked ``kept``; rows with the same id and text all
    get the same flag.
    """
    return _assign_clusters(docs, config).selectExpr(
        "row.id AS doc_id", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, even among duplicate rows, with all columns unchanged."""
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "turn")
    canonical_keys = materialize_and_clean_up(
        lambda: _assign_clusters(docs, config).filter("kept").select("row").distinct()
    )
    release_shuffles(docs.sparkSession)
    tiebreaker = struct(
        *(docs[i] for i, name in enumerate(docs.columns) if name != "text")
    )
    return (
        docs.withColumn(key_col, _doc_row_key())
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(key_col).orderBy(to_json(tiebreaker))),
        )
        .filter(col(rank_col) == 1)
        .join(canonical_keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _doc_row_key() -> Column:
    return row_key(col("doc_id"), col("text"))


def _assign_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    docs = docs.select(
        _doc_row_key().alias("row"), null_to_empty(col("text")).alias("text")
    )
    load = greatest(
        octet_length("text") / config.block_bytes, lit(1 / config.block_rows)
    )
    hashed_docs = materialize(
        docs.select(
            "row",
            content_hash(col("text")).alias("key"),
            load.alias("load"),
            _band_buckets(col("text"), config).alias("buckets"),
        )
    )
    nulls_last = struct(col("row.id").isNull().alias("missing"), "row")
    nodes = hashed_docs.groupBy("key").agg(
        F.min(nulls_last).alias("first_id"),
        first("load").alias("load"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    clusters = assign_group_ids(
        nodes.select("node", "key", "first_id"), _find_edges(docs, nodes, config)
    )
    clusters = materialize(clusters.selectExpr("key", "group_id.row AS keeper"))
    return lookup_join(hashed_docs.select("row", "key"), clusters, ["key"]).selectExpr(
        "row", "keeper.id AS class_id", "row = keeper AS kept"
    )


def _find_edges(docs: DataFrame, nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return enough verified edges to connect every similar pair of nodes that shares a bucket."""
    members = nodes.select("node", "load", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("pivot"),
        ceil(F.sum("load")).alias("blocks"),
    )
    bucket_stats = materialize(bucket_stats.filter("size > 1"))
    members = materialize(lookup_join(members, bucket_stats, ["bucket"], "inner"))
    primary_buckets = members.groupBy("node").agg(
        expr("max(struct(size, bucket, pivot, blocks)) AS home")
    )
    primary_buckets = materialize(
        primary_buckets.join(nodes, "node").select("node", "first_id.row", "home.*")
    )
    candidates = primary_buckets.select("row", "node")
    texts = (
        apply_bloom_filter(docs, candidates, ["row"])
        .dropDuplicates(["row"])
        .join(candidates, "row")
    )
    texts = materialize(texts.drop("row"))

    primary_edges = _verify_candidates(
        _build_primary_tiles(primary_buckets), texts, config
    )
    clustered = members.select("bucket", "node", "load").join(
        find_connected_components(primary_edges), "node", "left"
    )
    clustered = materialize(clustered.withColumn("root", coalesce("root", "node")))
    return primary_edges.union(
        _verify_candidates(_build_remaining_tiles(clustered), texts, config)
    )


def _build_primary_tiles(primary_buckets: DataFrame) -> DataFrame:
    """Assign each node to one block of its largest bucket, and copy the pivot to every block."""
    return (
        primary_buckets.withColumn("block", node_block_id(col("blocks")))
        .select("bucket", "block", explode(array("node", "pivot")).alias("node"))
        .distinct()
        .selectExpr(
            "bucket",
            "block AS low_block",
            "block AS high_block",
            "node",
            "node AS root",
        )
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest cluster."""
    cluster_loads = members.groupBy("bucket", "root").agg(F.sum("load").alias("load"))
    bucket_stats = cluster_loads.groupBy("bucket").agg(
        count("*").alias("groups"),
        max_by("root", "load").alias("main"),
        ceil(F.max("load")).alias("main_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
        (F.sum("load") <= 1).alias("fits"),
    )
    members = lookup_join(
        members, materialize(bucket_stats.filter("groups > 1")), ["bucket"], "inner"
    )
    other_blocks = col("other_blocks")
    main_blocks = expr("IF(fits, 0, main_blocks)")
    is_main = expr("root = main AND NOT fits")
    block = when(is_main, other_blocks + node_block_id(main_blocks)).otherwise(
        node_block_id(other_blocks)
    )
    blocks_to_compare = when(is_main, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    return replicate_to_tiles(members.withColumn("block", block), blocks_to_compare)


def _verify_candidates(
    tiled: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    hasher = RangeHasher()

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        shingles = weighted_shingles(tile["text"], config.shingle_words, hasher)
        edges = find_spanning_edges(shingles, tile["root"].to_numpy(), config.threshold)
        nodes = tile["node"].to_numpy()
        return pa.record_batch(
            {"node": nodes[edges[:, 0]], "other": nodes[edges[:, 1]]}
        )

    tiled = tiled.select(*TILE_KEYS, "node", "root").join(texts, "node")
    return materialize(map_tiles(tiled, verify_tile, "node long, other long"))


def _band_buckets(text: Column, config: MinHashConfig) -> Column:
    bands, band_size = config.bands, config.band_size

    @arrow_udf("array<long>")
    def band_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = RangeHasher()
        for texts in iter_text_slices(batches):
            shingles = weighted_shingles(texts, config.shingle_words, hasher)
            buckets = np.tile(np.arange(bands, dtype=np.uint64), len(texts))
            for hashes in (
                compute_signatures(shingles, bands * band_size).reshape(-1, band_size).T
            ):
                buckets = mix64(buckets + hashes)
            offsets = np.arange(len(texts) + 1) * bands
            yield pa.ListArray.from_arrays(offsets, buckets.view(np.int64))

    return band_buckets(text)
