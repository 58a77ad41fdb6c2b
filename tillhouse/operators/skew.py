"""Skew-resistant joins for data dominated by a hot key, such as the walk-in account.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
which is not the case for an aggregated lookup. Hot keys are therefore found and salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from tillhouse.sources.sizes import (
    estimate_bytes,
    is_broadcastable,
    get_shuffle_partition_count,
)

# Session config: minimum row count for a key to be considered hot.
HOT_KEY_ROWS_CONF = "spark.tillhouse.hotKeyRows"
# Session config: maximum size of a broadcast Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS_CONF = "spark.tillhouse.filterWords"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 500
_HOT_KEYS_PER_PARTITION = 4
_DEFAULT_BLOOM_FILTER_WORDS = 1 << 20
# At this many keys per word, the Bloom filter's false positive rate is about 50%.
_KEYS_PER_SATURATED_WORD = 32
_BLOOM_FILTER_SIZE_RATIO = 8


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill a large part of a shuffle partition.

    Hot keys are detected by sampling and capped at a few per partition. They only affect
    partitioning, so false positives and false negatives never change query results.
    """
    if is_broadcastable(df):
        return []
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partition_count(df)
    sample = df.selectExpr(f"{_hash_sql(keys)} AS key_hash").sample(fraction, seed=1)
    counts = dict(
        sample.rollup("key_hash").count().orderBy(desc("count")).take(max_hot_keys + 1)
    )
    total = counts.pop(None, 0)
    threshold = max(min_rows * fraction, total / max_hot_keys)
    return sorted(key_hash for key_hash, count in counts.items() if count >= threshold)


def is_hot_key_sql(keys: Sequence[str], hashes: Sequence[int]) -> str:
    """Build a SQL predicate matching ``keys`` against ``hashes`` from ``find_hot_key_hashes``."""
    return f"{_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def maybe_apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter to ``df`` only if its key data is much larger than ``build_df``'s."""
    probe_bytes, build_bytes = (
        estimate_bytes(side.select(*keys)) for side in (df, build_df)
    )
    return (
        df
        if probe_bytes < _BLOOM_FILTER_SIZE_RATIO * build_bytes
        else apply_bloom_filter(df, build_df, keys)
    )


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df``, without shuffling it, using a Bloom filter of the ``keys`` in ``build_df``.

    The result may include false positives. The filter size is capped by
    ``BLOOM_FILTER_WORDS_CONF``, so it can always be broadcast. If the keys would saturate the
    filter, it is skipped and ``df`` is returned unchanged.
    """
    max_words = int(
        df.sparkSession.conf.get(
            BLOOM_FILTER_WORDS_CONF, str(_DEFAULT_BLOOM_FILTER_WORDS)
        )
    )
    max_keys = _KEYS_PER_SATURATED_WORD * max_words
    if (
        estimate_bytes(build_df.select(*keys)) > max_keys
        and build_df.count() > max_keys
    ):
        return df
    key_hash = _hash_sql(keys)
    word_index = f"shiftrightunsigned({key_hash}, 18) % {max_words}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {s}) & 63))" for s in (0, 6, 12)
    )
    bloom_filter = build_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    all_bits_set = expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return df.join(broadcast(bloom_filter), all_bits_set, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: str | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup`` on ``keys`` and an optional SQL ``condition``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup within the
    session's size threshold is broadcast. Otherwise hot keys are salted across all partitions
    and only their lookup rows are replicated. If ``df`` is expensive to compute, pass a cheaper
    DataFrame with a similar key distribution as ``key_source`` for hot key detection.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        lookup = broadcast(lookup)
    else:
        hot_hashes = find_hot_key_hashes(df if key_source is None else key_source, keys)
        # Equal join keys are only guaranteed equal hashes if their data types match.
        dtypes = dict(df.dtypes)
        lookup = lookup.withColumns({key: col(key).cast(dtypes[key]) for key in keys})
        if how in ("inner", "left_semi"):
            df = maybe_apply_bloom_filter(df, lookup, keys)
        if hot_hashes:
            df, lookup = _salt_hot_keys(df, lookup, is_hot_key_sql(keys, hot_hashes))
            keys.append("_salt")
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [f"{key} = {alias}" for key, alias in aliases.items()]
    on = expr(" AND ".join([*key_conditions, f"({condition or 'true'})"]))
    return df.join(lookup.withColumnsRenamed(aliases), on, how).drop(
        "_salt", *aliases.values()
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, is_hot: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, replicating hot-key lookup rows for every salt value.

    The salt is derived from the partition ID. Unlike a random salt, it is stable across task
    retries. Unlike a row hash, it also spreads exact duplicates.
    """
    num_salts = get_shuffle_partition_count(df)
    return (
        df.selectExpr(
            "*", f"IF({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
        ),
        lookup.selectExpr(
            "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
        ),
    )


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
