"""Deterministic, size-limited sampling of training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, shiftrightunsigned, xxhash64


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest hashes.

    The result is independent of row order and partitioning. A hash pre-filter keeps about twice
    ``max_rows`` rows, so the final top-k does not collect ``max_rows`` rows from every task.
    """
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    n_distinct = df.agg(approx_count_distinct(row_hash)).first()[0]
    fraction = (2 * max_rows + 100) / max(n_distinct, 1)
    return (
        df.filter(row_hash <= fraction * 2**63)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
