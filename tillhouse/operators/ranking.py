"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by the SQL expressions in ``order_by``.

    Row numbers are added as ``rank_column``. Spark applies the limit within each task before
    the shuffle, so each task shuffles at most ``n`` rows per key. The sort key starts with a hash
    because IDs share long prefixes, which would defeat the sorter's 8-byte prefix comparison.
    """
    partition_keys = ", ".join(keys)
    window = f"PARTITION BY xxhash64({partition_keys}), {partition_keys} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}")
    return ranked.filter(f"{rank_column} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by`` descending, nulls last."""
    descending = [f"{column} DESC NULLS LAST" for column in order_by]
    return top_n_per_key(df, keys, descending, 1, "_rank").drop("_rank")
