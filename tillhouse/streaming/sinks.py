"""Exactly-once micro-batch sinks. Writes are keyed by batch name, so replays are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.skew import lookup_join
from tillhouse.plans.runs import run_in_parallel
from tillhouse.sources.frames import Columns, in_partitions, get_partition_values
from tillhouse.sources.scratch import cached, materialize, scratch_scope
from tillhouse.sources.sizes import repartition_small_input
from tillhouse.sources.warehouse import BATCH_COLUMN, Partitions, Table, Warehouse

EVENT_DATE_COLUMN = "event_date"
LAST_BATCH_COLUMN = "last_batch"
COMPACTED_BATCH = "compacted"

_ROW_HASH_COLUMN = "row_hash"
# The latest date partitions still receive rows, so compact them only above the batch limit.
_OPEN_DAYS, _MOST_BATCHES = 3, 100


def daily_table(name: str, columns: Columns) -> Table:
    """Define a table partitioned by UTC date and batch, so that reads can prune by date."""
    columns = {**columns, _ROW_HASH_COLUMN: "bigint", EVENT_DATE_COLUMN: "date"}
    return Table(
        name,
        columns,
        partition_by=(EVENT_DATE_COLUMN, BATCH_COLUMN),
        cluster_by=(_ROW_HASH_COLUMN,),
    )


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream, with idempotent write operations."""

    warehouse: Warehouse
    name: str
    rows: DataFrame

    def append(self, *outputs: tuple[Table, DataFrame]) -> None:
        """Append rows to several tables in parallel."""
        writes = [
            partial(self.warehouse.write_batch, *output, self.name)
            for output in outputs
        ]
        run_in_parallel(self.warehouse.spark, writes)

    def append_unseen(
        self, table: Table, df: DataFrame, skip_lookup_sql: str = "false"
    ) -> DataFrame:
        """Deduplicate ``df`` against a ``daily_table``, then append and return the new rows.

        The table itself is the deduplication state, so there is no lateness limit. Rows matching
        the predicate ``skip_lookup_sql`` are known to be new and need no lookup.
        """
        columns = [name for name in table.columns if name != _ROW_HASH_COLUMN]
        lookup_flags_df = df.groupBy(col(EVENT_DATE_COLUMN).cast("string")).agg(
            expr(f"NOT bool_and({skip_lookup_sql})")
        )
        needs_lookup_by_day = dict(lookup_flags_df.collect())
        new_df = (
            df.select(*columns)
            .distinct()
            .withColumn(_ROW_HASH_COLUMN, xxhash64(*columns))
        )
        if self.warehouse.is_written(table):
            self._compact(table, list(needs_lookup_by_day))
            if lookup_days := [
                day for day, needs_lookup in needs_lookup_by_day.items() if needs_lookup
            ]:
                existing_df, join_condition = _alias_for_join(
                    self._lookalikes(table, lookup_days, new_df), columns
                )
                new_df = new_df.join(existing_df, join_condition, "left_anti")
        self.warehouse.write_batch(table, new_df, self.name)
        return self.warehouse.read(table, list(needs_lookup_by_day)).filter(
            col(BATCH_COLUMN) == self.name
        )

    def _lookalikes(self, table: Table, days: Partitions, df: DataFrame) -> DataFrame:
        """Return stored rows whose hash occurs in ``df``. Only matching batches are read in full."""
        existing_df = self.warehouse.read_for_update(table, days).filter(
            col(BATCH_COLUMN) != self.name
        )
        existing_hashes = existing_df.select(_ROW_HASH_COLUMN, BATCH_COLUMN)
        incoming_hashes = df.select(_ROW_HASH_COLUMN)
        matches = materialize(
            lookup_join(
                existing_hashes, incoming_hashes, [_ROW_HASH_COLUMN], "left_semi"
            )
        )
        candidates_df = existing_df.filter(
            in_partitions(BATCH_COLUMN, get_partition_values(matches, BATCH_COLUMN))
        )
        return lookup_join(
            candidates_df,
            matches.select(_ROW_HASH_COLUMN),
            [_ROW_HASH_COLUMN],
            "left_semi",
        )

    def _compact(self, table: Table, affected_days: Partitions) -> None:
        """Compact the batches of inactive date partitions, and of active ones over the batch limit.

        The current batch stays separate so that a replay can still identify it.
        """
        counts = self.warehouse.batch_counts(table)
        active_days = {*sorted(counts)[-_OPEN_DAYS:], *affected_days}
        if days_to_compact := [
            d
            for d, n in counts.items()
            if n > (_MOST_BATCHES if d in active_days else 1)
        ]:
            batch_expr = when(col(BATCH_COLUMN) == self.name, self.name).otherwise(
                COMPACTED_BATCH
            )
            compacted_df = self.warehouse.read_for_update(
                table, days_to_compact
            ).withColumn(BATCH_COLUMN, batch_expr)
            self.warehouse.replace_where(
                table, EVENT_DATE_COLUMN, days_to_compact, compacted_df
            )

    def added_to(
        self, table: Table, keys: Sequence[str], batch_totals: DataFrame
    ) -> DataFrame:
        """Return the stored totals plus ``batch_totals``, skipping keys this batch already updated."""
        existing_df = self.warehouse.read_for_update(table).select(
            *batch_totals.columns, LAST_BATCH_COLUMN
        )
        applied_df, join_condition = _alias_for_join(
            existing_df.filter(col(LAST_BATCH_COLUMN) == self.name), keys
        )
        pending_df = batch_totals.join(
            applied_df, join_condition, "left_anti"
        ).withColumn(LAST_BATCH_COLUMN, lit(self.name))
        sum_exprs = [
            expr(f"sum({name}) AS {name}")
            for name in batch_totals.columns
            if name not in keys
        ]
        last_batch_expr = expr(f"max({LAST_BATCH_COLUMN}) AS {LAST_BATCH_COLUMN}")
        return (
            existing_df.unionByName(pending_df)
            .groupBy(*keys)
            .agg(*sum_exprs, last_batch_expr)
        )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    *,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, resuming from the checkpoint for ``name``.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it ends
    after processing the available data. ``decode`` runs once per batch, before ``process_batch``.
    """

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if decode is not None:
            df = decode(repartition_small_input(df))
        with scratch_scope(), cached(df):
            process_batch(MicroBatch(warehouse, f"{name}-{batch_id:08d}", df))

    writer = stream_df.writeStream.foreachBatch(on_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=warehouse.stream_checkpoint(name)
    )


def _alias_for_join(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return the aliased ``columns`` and a null-safe join condition against their original names."""
    aliased_df = df.selectExpr(*(f"{name} AS _other_{name}" for name in columns))
    return aliased_df, expr(
        " AND ".join(f"{name} <=> _other_{name}" for name in columns)
    )
