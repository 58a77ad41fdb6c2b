"""Time-ordered window functions that split hot keys across tasks to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.skew import find_hot_key_hashes, is_hot_key_sql, lookup_join
from tillhouse.sources.sizes import get_shuffle_partition_count

_SLICES_PER_PARTITION, _MOST_SLICES = 8, 1024
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Timeline:
    """Add window columns to rows that are unique and non-null on ``key`` and ``time_col``.

    A regular key uses one window partition. A key that is hot in ``key_source`` is sliced at time
    quantiles, which keeps slices balanced even for bursty data. Each slice is its own partition,
    and a second window over per-slice aggregates propagates values across slice boundaries.
    """

    def __init__(self, key: str, time_col: str, key_source: DataFrame) -> None:
        self._key = key
        self._time = time_col
        self._hot = find_hot_key_hashes(key_source, [key])
        self._cuts = self._quantiles(key_source) if self._hot else []

    def with_previous(self, df: DataFrame, output_col: str, value: str) -> DataFrame:
        """Add the previous row's ``value``. It must be non-null; wrap nullable ones in a struct."""
        agg_sql = f"max_by({value}, {self._time})"
        return self._scan(
            df, output_col, value, "lag({}) OVER ({})", agg_sql, "coalesce({}, {})"
        )

    def with_next(self, df: DataFrame, output_col: str, value: str) -> DataFrame:
        """Add the next row's ``value``, which must be non-null."""
        agg_sql = f"min_by({value}, {self._time})"
        return self._scan(
            df, output_col, value, "lead({}) OVER ({})", agg_sql, "coalesce({}, {})"
        )

    def with_earlier_max(self, df: DataFrame, output_col: str, value: str) -> DataFrame:
        """Add the running maximum of ``value``, excluding the current row."""
        window_template = f"max({{}}) OVER ({{}} {_PRECEDING_ROWS_FRAME})"
        return self._scan(
            df, output_col, value, window_template, f"max({value})", "greatest({}, {})"
        )

    def with_rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a dense rank by time per key. Only this method allows duplicate (key, time) pairs."""
        key, time_col = self._key, self._time
        if not self._hot:
            rank_sql = f"dense_rank() OVER (PARTITION BY {key} ORDER BY {time_col})"
            return df.withColumn(output_col, expr(rank_sql))
        window_template = f"coalesce(sum({{}}) OVER ({{}} {_PRECEDING_ROWS_FRAME}), 0)"
        distinct_times = df.select(key, time_col).distinct()
        ranked = self._scan(
            distinct_times,
            output_col,
            "1",
            window_template,
            "count(*)",
            "int(1 + {} + coalesce({}, 0))",
        )
        return lookup_join(df, ranked, [key, time_col])

    def _quantiles(self, df: DataFrame) -> list[int]:
        num_slices = min(
            _MOST_SLICES, _SLICES_PER_PARTITION * get_shuffle_partition_count(df)
        )
        probabilities = ", ".join(f"{n / num_slices}D" for n in range(1, num_slices))
        quantiles_sql = (
            f"percentile_approx(unix_micros({self._time}), array({probabilities}))"
        )
        hot_rows = df.filter(is_hot_key_sql([self._key], self._hot))
        return sorted(set(hot_rows.selectExpr(quantiles_sql).first()[0] or []))

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value: str,
        window_template: str,
        agg_sql: str,
        combine_template: str,
    ) -> DataFrame:
        key, time_col = self._key, self._time
        if not self._hot:
            window_sql = window_template.format(
                value, f"PARTITION BY {key} ORDER BY {time_col}"
            )
            return df.withColumn(output_col, expr(window_sql))

        is_hot = is_hot_key_sql([key], self._hot)
        slice_index = _bucket_index_sql(f"unix_micros({time_col})", self._cuts)
        sliced = df.withColumn("_slice", expr(f"IF({is_hot}, {slice_index}, 0)"))
        within_slice_sql = window_template.format(
            value, f"PARTITION BY {key}, _slice ORDER BY {time_col}"
        )
        cross_slice_sql = window_template.format(
            "_summary", f"PARTITION BY {key} ORDER BY _slice"
        )
        carryover = (
            sliced.filter(is_hot)
            .groupBy(key, "_slice")
            .agg(expr(f"{agg_sql} AS _summary"))
            .selectExpr(key, "_slice", f"{cross_slice_sql} AS _carried")
        )
        return (
            sliced.withColumn("_within", expr(within_slice_sql))
            .join(carryover, [key, "_slice"], "left")
            .withColumn(
                output_col, expr(combine_template.format("_within", "_carried"))
            )
            .drop("_slice", "_within", "_carried")
        )


def _bucket_index_sql(value: str, boundaries: list[int], offset: int = 0) -> str:
    """Build a SQL binary search that counts the sorted ``boundaries`` at or below ``value``."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left_sql = _bucket_index_sql(value, boundaries[:mid], offset)
    right_sql = _bucket_index_sql(value, boundaries[mid + 1 :], offset + mid + 1)
    return f"IF({value} < {boundaries[mid]}L, {left_sql}, {right_sql})"
