"""A sorted index of transaction ids and dates that lets small merges avoid a fact table scan.

The index is valid only while the fact table is sealed. Any write that does not update the index
unseals the table, and merges fall back to scanning its id column until the index is rebuilt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.functions.text import sql_text
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.frames import get_partition_values
from tillhouse.sources.warehouse import BATCH_COLUMN, Partitions, Warehouse
from tillhouse.tables import FACT, FACT_IDS

_BATCHES_BEFORE_COMPACTION = 256
_MAX_PUSHDOWN_RANGES = 200


def maintain_fact_id_index(warehouse: Warehouse) -> None:
    """Rebuild the index if it is missing or stale, or compact it if it has too many batches."""
    if not warehouse.is_sealed(FACT):
        warehouse.replace(FACT_IDS, warehouse.read_for_update(FACT), by_range=True)
        warehouse.seal(FACT)
    elif len(warehouse.batches(FACT_IDS)) > _BATCHES_BEFORE_COMPACTION:
        warehouse.replace(
            FACT_IDS,
            warehouse.read_for_update(FACT_IDS).drop(BATCH_COLUMN),
            by_range=True,
        )


def add_fact_ids(warehouse: Warehouse, sales: DataFrame) -> None:
    """Index sales before they are written to the fact table. Extra entries are harmless."""
    warehouse.write_batch(FACT_IDS, sales, uuid.uuid4().hex)


def find_partitions_for_ids(warehouse: Warehouse, ids: DataFrame) -> Partitions:
    """Return the fact table's date partitions that may contain any of ``ids``."""
    candidates = warehouse.read_for_update(FACT_IDS).filter(_build_id_range_filter(ids))
    matches = lookup_join(candidates, ids, ["transaction_id"], "left_semi")
    return get_partition_values(matches, "transaction_date")


def _build_id_range_filter(ids: DataFrame) -> Column:
    """Build an id range filter for Parquet pushdown. With too many ranges, match all rows."""
    ranges = ids.groupBy(expr("left(transaction_id, length(transaction_id) - 4)"))
    ranges = ranges.agg(F.min("transaction_id"), F.max("transaction_id")).take(
        _MAX_PUSHDOWN_RANGES + 1
    )
    if len(ranges) > _MAX_PUSHDOWN_RANGES:
        return lit(True)
    predicates = (
        f"transaction_id >= {sql_text(min_id)} AND transaction_id <= {sql_text(max_id)}"
        for _, min_id, max_id in ranges
    )
    return expr(" OR ".join(predicates) or "false")
