"""Pairwise comparison within hash buckets, using bounded-size tiles to handle any bucket size.

Each bucket is hash-partitioned into blocks. A tile holds one or two blocks, and every pair of
members appears together in some tile. Tasks compare members within a tile and emit at most one edge
per member, so a bucket's pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm.batches import iter_key_groups
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import get_shuffle_partition_count

TILE_KEYS = ["bucket", "low_block", "high_block"]


def node_block_id(num_blocks: Column) -> Column:
    """Hash ``node`` to one of its bucket's ``num_blocks`` blocks."""
    return pmod(xxhash64("node"), num_blocks)


def replicate_to_tiles(members: DataFrame, num_partner_blocks: Column) -> DataFrame:
    """Replicate members to the tiles pairing their ``block`` with the first ``num_partner_blocks``."""
    paired_df = members.withColumn(
        "partner", explode(sequence(lit(0), num_partner_blocks - 1))
    )
    tile_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return paired_df.withColumns(tile_columns).drop("partner")


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each multi-row tile. Most tiles are tiny, so they share Arrow batches."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_key_groups(batches, TILE_KEYS):
            if len(tile) > 1 and len(matches := compare(tile)):
                yield matches

    partitioned_df = tiled_df.repartition(
        get_shuffle_partition_count(tiled_df), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS)
    return partitioned_df.mapInArrow(compare_tiles, schema)


def assign_group_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``group_id`` to each node: the minimum ``first_id`` in its connected component."""
    components_df = nodes.join(find_connected_components(edges), "node", "left")
    components_df = materialize(
        components_df.withColumn("root", coalesce("root", "node"))
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("first_id").alias("least"), count("*").alias("n")
    )
    groups_df = materialize(groups_df.filter("n > 1").drop("n"))
    joined_df = lookup_join(components_df, groups_df, ["root"])
    return joined_df.withColumn("group_id", coalesce("least", "first_id")).drop("least")
