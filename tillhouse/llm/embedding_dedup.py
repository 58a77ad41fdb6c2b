"""Detect near-duplicate embeddings with LSH, exact cosine similarity and connected components.

Two vectors at an angle t fall on the same side of a random hyperplane with probability 1 - t/pi
(Charikar, 2002). A vector's sketch holds its sign bits for a few hundred hyperplanes. Each hash
table uses a subset of those bits as its bucket key, and the number of tables is chosen to meet the
target recall at the threshold. Identical vectors are deduplicated before hashing, and buckets are
compared in tiles of bounded size.

Only sketches are shuffled for every table. A full vector is shuffled to a tile only if it belongs
to a candidate pair that no earlier table produced. Exact cosine similarity is then computed within
that tile.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from tillhouse.llm.columns import content_hash
from tillhouse.llm.tiles import (
    TILE_KEYS,
    node_block_id,
    replicate_to_tiles,
    assign_group_ids,
    map_tiles,
)
from tillhouse.operators.skew import maybe_apply_bloom_filter, lookup_join
from tillhouse.sources.frames import union_all
from tillhouse.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    release_shuffles,
)

_MIN_BITS = 8
_VECTORS_PER_BUCKET = 256
_TILE_MEMBER_COLUMNS = [*TILE_KEYS, "block", "table", "node"]
# Fraction of the false-negative budget (1 - recall) allotted to the Hamming distance prefilter.
_SCREENED_FRACTION = 0.02


@dataclass(frozen=True)
class HyperplaneLshConfig:
    """Settings for random-hyperplane locality-sensitive hashing (LSH).

    ``recall`` is the probability of finding a pair at ``threshold``; it is higher for more similar
    pairs. A sketch consists of ``sketch_words`` 64-bit words. ``block_rows`` limits tile size and
    ``tables_per_pass`` limits the shuffle data on disk at one time; neither affects the result.
    """

    threshold: float = 0.9
    recall: float = 0.995
    sketch_words: int = 4
    block_rows: int = 512
    tables_per_pass: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

    @property
    def planes(self) -> int:
        """The number of hyperplanes, one per sketch bit."""
        return 64 * self.sketch_words

    def radius(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair."""
        tail_probs = np.cumsum(self._distance_chances()[::-1])
        return (
            int(np.count_nonzero(tail_probs > _SCREENED_FRACTION * (1 - self.recall)))
            - 1
        )

    def shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the table count and bits per table that meet the recall with small buckets.

        Tables sample bits from the same sketch, so they are independent only when conditioned on
        the Hamming distance.
        """
        bits = max(_MIN_BITS, (num_vectors // _VECTORS_PER_BUCKET).bit_length())
        pmf = self._distance_chances()[: self.radius() + 1]
        subset_counts = [
            math.comb(self.planes - distance, bits) for distance in range(len(pmf))
        ]
        p_miss = np.array([1 - count / subset_counts[0] for count in subset_counts])
        num_tables = bisect_left(
            range(1 << 40), self.recall, key=lambda n: pmf @ (1 - p_miss**n)
        )
        return num_tables, bits

    def table_planes(self, num_vectors: int) -> np.ndarray:
        """Return one boolean mask per table, selecting the hyperplanes in its bucket key."""
        num_tables, bits = self.shape(num_vectors)
        masks = np.tile(np.arange(self.planes) < bits, (num_tables, 1))
        return np.random.default_rng([self.seed, 1]).permuted(masks, axis=1)

    def _distance_chances(self) -> np.ndarray:
        """Return the distribution of sketch Hamming distances for a pair at the threshold."""
        p_flip = math.acos(self.threshold) / math.pi
        return np.polynomial.polynomial.polypow([1 - p_flip, p_flip], self.planes)


def find_similar_vectors(
    vectors: DataFrame, hashing: HyperplaneLshConfig = HyperplaneLshConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` input row.

    Rows are linked if their double-precision cosine similarity meets the threshold. ``n_links``
    counts a row's direct neighbours, including identical vectors and duplicate rows.
    ``component_id`` is the minimum id in the connected component, and rows with that id are marked
    ``kept``. A vector that is null, empty or zero, or has a null or non-finite element, has no
    links. Vectors of different dimensions are never linked. A row with a null id is linked
    normally, but never supplies the component id.
    """
    is_valid = expr("""forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
        AND exists(embedding, x -> x != 0)""")
    key = when(is_valid, content_hash(col("embedding").cast("string")))
    keyed = vectors.select("vec_id", "embedding", key.alias("key"))
    distinct = (
        keyed.filter(is_valid)
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
            size(first("embedding")).alias("length"),
        )
    )
    distinct = distinct.withColumn("sketch", _compute_sketch(col("embedding"), hashing))
    distinct = materialize(distinct.withColumn("node", monotonically_increasing_id()))
    edges = _find_edges(distinct, hashing)

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.select("node", "key", "first_id", "copies").join(
        degrees, "node", "left"
    )
    results = assign_group_ids(nodes, edges.select("node", "other")).selectExpr(
        "key", "coalesce(links, 0) + copies - 1 AS n_links", "group_id"
    )
    return lookup_join(
        keyed.drop("embedding"), materialize(results), ["key"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(group_id, vec_id) AS component_id",
        "vec_id <=> coalesce(group_id, vec_id) AS kept",
    )


def _find_edges(distinct: DataFrame, hashing: HyperplaneLshConfig) -> DataFrame:
    """Return the link count and local component root of each linked ``node`` in each tile."""
    planes = hashing.table_planes(distinct.count())
    pass_edges = []
    for first_table in range(0, len(planes), hashing.tables_per_pass):
        if pass_edges:
            release_shuffles(distinct.sparkSession)
        tiled = _assign_sketches_to_tiles(distinct, planes, first_table, hashing)
        pass_edges.append(
            materialize_and_clean_up(
                _verify_candidates, tiled, distinct, planes, hashing
            )
        )
    return union_all(pass_edges)


def _assign_sketches_to_tiles(
    distinct: DataFrame,
    planes: np.ndarray,
    first_table: int,
    hashing: HyperplaneLshConfig,
) -> DataFrame:
    """Replicate each sketch to its tiles for the pass that starts at ``first_table``."""
    masks = _pack_bits(
        planes[first_table : first_table + hashing.tables_per_pass]
    ).tolist()
    masks_sql = ", ".join(
        f"array({', '.join(f'{word}L' for word in mask)})" for mask in masks
    )
    bits_sql = ", ".join(
        f"sketch[{word}] & mask[{word}]" for word in range(hashing.sketch_words)
    )
    members = distinct.selectExpr(
        "*", f"posexplode(array({masks_sql})) AS (n, mask)"
    ).selectExpr(
        "node",
        "sketch",
        f"n + {first_table} AS table",
        f"xxhash64(n, length, {bits_sql}) AS bucket",
    )
    sizes = members.groupBy("bucket").agg(
        ceil(F.count("*") / hashing.block_rows).alias("blocks")
    )
    members = lookup_join(members, materialize(sizes.filter("blocks > 1")), ["bucket"])
    num_blocks = coalesce("blocks", lit(1))
    return replicate_to_tiles(
        members.withColumn("block", node_block_id(num_blocks)), num_blocks
    ).drop("blocks")


def _verify_candidates(
    tiled: DataFrame,
    distinct: DataFrame,
    planes: np.ndarray,
    hashing: HyperplaneLshConfig,
) -> DataFrame:
    """Prefilter tiles by Hamming distance, join the embeddings, and check cosine similarity."""
    radius = hashing.radius()

    def prefilter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        candidates = np.concatenate(_find_candidate_pairs(tile, planes, radius))
        return tile.select(_TILE_MEMBER_COLUMNS).filter(
            np.bincount(candidates, minlength=len(tile)) > 0
        )

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        return _compute_tile_edges(
            tile, *_find_candidate_pairs(tile, planes, radius), hashing.threshold
        )

    members = materialize(
        map_tiles(
            tiled,
            prefilter_tile,
            tiled.select(_TILE_MEMBER_COLUMNS).schema.toNullable().toDDL(),
        )
    )
    vectors = distinct.select("node", "copies", "sketch", "embedding")
    with_vectors = members.join(
        maybe_apply_bloom_filter(vectors, members, ["node"]), "node"
    )
    return map_tiles(with_vectors, verify_tile, "node long, links long, other long")


def _compute_sketch(embedding: Column, hashing: HyperplaneLshConfig) -> Column:
    @arrow_udf("array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            dims = vectors.value_lengths().to_numpy()
            sign_bits = np.zeros((len(vectors), hashing.planes), bool)
            for dim in np.unique(dims):
                indices = np.flatnonzero(dims == dim)
                normals = np.random.default_rng(hashing.seed).normal(
                    size=(dim, hashing.planes)
                )
                sign_bits[indices] = (
                    _rescale_vectors(vectors.take(indices)) @ normals > 0
                )
            offsets = np.arange(len(vectors) + 1) * hashing.sketch_words
            yield pa.ListArray.from_arrays(offsets, _pack_bits(sign_bits).ravel())

    return sketch(embedding)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Cast vectors to doubles and scale them exactly by powers of two so squares can't overflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_candidate_pairs(
    tile: pa.RecordBatch, planes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs within the Hamming radius that collide in no earlier table."""
    low, high, table = (
        tile[name][0].as_py() for name in ("low_block", "high_block", "table")
    )
    block_ids = tile["block"].to_numpy()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    sign_bits = np.unpackbits(_to_matrix(tile["sketch"]).view(np.uint8), axis=1)
    signs = 2 * sign_bits.astype(np.float32) - 1
    within_radius = signs[left] @ signs[right].T >= sign_bits.shape[1] - 2 * radius
    src, dst = np.nonzero(np.triu(within_radius, 1) if low == high else within_radius)
    src, dst = left[src], right[dst]
    for earlier_mask in planes[:table]:
        if not len(src):
            break
        bucket_keys = sign_bits[:, earlier_mask] @ (
            1 << np.arange(np.count_nonzero(earlier_mask))
        )
        is_new = bucket_keys[src] != bucket_keys[dst]
        src, dst = src[is_new], dst[is_new]
    return src, dst


def _compute_tile_edges(
    tile: pa.RecordBatch, src: np.ndarray, dst: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Compute link counts and component roots from the row pairs that meet the cosine threshold."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    matrix = _rescale_vectors(tile["embedding"])
    dot_products = matrix @ matrix.T
    sq_norms = dot_products.diagonal().copy()
    is_edge = (
        dot_products[src, dst] / np.sqrt(sq_norms[src] * sq_norms[dst]) >= threshold
    )
    src, dst = np.concatenate([src[is_edge], dst[is_edge]]), np.concatenate(
        [dst[is_edge], src[is_edge]]
    )

    degrees = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    has_edges = degrees > 0
    return pa.record_batch(
        {
            "node": nodes[has_edges],
            "links": degrees[has_edges],
            "other": nodes[roots[has_edges]],
        }
    )
