"""Update the fact table in place, rewriting only the affected date partitions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.utc import start_of_utc_day, to_utc_date
from tillhouse.operators.sales import (
    DEDUP_ORDER_COLUMNS,
    fact_rows,
    compute_changes_by_load_day,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.star_reports import daily_sales
from tillhouse.plans.fact_ids import add_fact_ids, find_partitions_for_ids
from tillhouse.sources.frames import in_partitions, get_partition_values
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Partitions, Warehouse
from tillhouse.tables import BACKFILL_LOG, DAILY_SALES, FACT

_MERGE_KEYS = ["transaction_id"]
_PARTITION_COLUMN = "transaction_date"
_ALL_DAYS = "all"
_BACKFILLED = "backfilled-load-days"
_MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class FactMergeResult:
    """The result of a merge: the incoming ids that already existed and the rewritten partitions."""

    known_ids: DataFrame
    days: Partitions

    def with_action(self, facts: DataFrame) -> DataFrame:
        """Add ``action`` (KEPT, UPDATED or INSERTED) after an adopted fact table's first merge."""
        known_flags = self.known_ids.selectExpr(*_MERGE_KEYS, "true AS _known")
        action = (
            "IF(ingestion_timestamp IS NULL, 'KEPT', IF(_known, 'UPDATED', 'INSERTED'))"
        )
        return (
            lookup_join(facts, known_flags, _MERGE_KEYS)
            .withColumn("action", expr(action))
            .drop("_known")
        )


def merge_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    versions: DataFrame,
    *,
    may_overlap: bool = False,
) -> FactMergeResult:
    """Upsert clean sales into the fact table, looking up customer keys in ``versions``.

    The most recently ingested record is kept, regardless of transaction date. Existing rows with no
    ingestion timestamp, such as those adopted from another system, are always replaced on a match.
    The sales are ranked once, and each affected partition is written once. These partitions are
    found using the fact id index if it is up to date, or by scanning the fact table's id column.
    """
    with ExitStack() as post_commit, warehouse.rewriting(FACT) as rewrite:
        incoming = rewrite.add(fact_rows(sales, versions, may_overlap=may_overlap))
        ids, candidate_days = incoming.select(*_MERGE_KEYS), None
        if has_valid_index := warehouse.is_sealed(FACT):
            candidate_days = find_partitions_for_ids(warehouse, ids)
            add_fact_ids(warehouse, incoming)
        existing = warehouse.read(FACT, candidate_days).select(
            *_MERGE_KEYS, _PARTITION_COLUMN, "ingestion_timestamp"
        )
        matches = materialize(
            lookup_join(existing, ids, _MERGE_KEYS, "left_semi").distinct()
        )
        affected_days = _find_affected_partitions(matches, incoming)
        if conflict_days := [
            day for day, may_have_newer in affected_days.items() if may_have_newer
        ]:
            rewrite.add(
                _later_deliveries(warehouse.read(FACT, conflict_days), incoming)
            )
            rewrite.rank = DEDUP_ORDER_COLUMNS
        rewrite.partitions, rewrite.replaced = list(affected_days), matches.select(
            *_MERGE_KEYS
        )
        post_commit.enter_context(summary_kept_current(warehouse, list(affected_days)))
    if has_valid_index:
        warehouse.seal(FACT)
    return FactMergeResult(matches.select(*_MERGE_KEYS).distinct(), list(affected_days))


def upsert_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    versions: DataFrame,
    *,
    may_overlap: bool = False,
) -> FactMergeResult:
    """Merge sales into the fact table, or run the initial load if it has never been written."""
    if warehouse.is_written(FACT):
        return merge_sales(warehouse, sales, versions, may_overlap=may_overlap)
    with summary_kept_current(warehouse):
        warehouse.replace(FACT, fact_rows(sales, versions, may_overlap=may_overlap))
    return FactMergeResult(sales.select(*_MERGE_KEYS).limit(0), [])


def get_previous_day_candidates(sales: DataFrame, run_date: date) -> DataFrame:
    """Return all records for the ids that have a record dated the day before ``run_date``.

    No other id can end up in that day's partition.
    """
    previous_day_sales = sales.filter(col(_PARTITION_COLUMN) == run_date - timedelta(1))
    return lookup_join(
        sales,
        materialize(previous_day_sales.select(*_MERGE_KEYS).distinct()),
        _MERGE_KEYS,
        "left_semi",
    )


def append_previous_day(
    warehouse: Warehouse, batch: DataFrame, run_date: date
) -> DataFrame:
    """Append and return the fact rows dated the day before ``run_date`` whose ids are new."""
    previous_day = run_date - timedelta(1)
    candidates = materialize(batch.filter(col(_PARTITION_COLUMN) == previous_day))
    existing_ids = warehouse.read_for_update(FACT).select(*_MERGE_KEYS)
    known_ids = lookup_join(
        existing_ids, candidates.select(*_MERGE_KEYS), _MERGE_KEYS, "left_semi"
    ).distinct()
    new_rows = materialize(candidates.join(known_ids, _MERGE_KEYS, "left_anti"))
    with summary_kept_current(warehouse, [str(previous_day)]):
        warehouse.append(FACT, new_rows)
    return new_rows


def backfill(
    warehouse: Warehouse,
    sales: DataFrame,
    versions: DataFrame,
    before: date | None = None,
    days_per_merge: int = 31,
    may_overlap: bool = False,
) -> DataFrame:
    """Merge every load date that has not been backfilled yet, and return the full backfill log.

    Dates are merged in batches, which gives the same result as merging them one at a time. Pass
    ``before`` if the latest load date may be incomplete, since completed dates are not reprocessed.
    A date already merged by another job is merged again, which is safe as the merge is idempotent.
    """
    if before is not None:
        sales = sales.filter(col("ingestion_timestamp") < start_of_utc_day(before))
    dated_sales = sales.withColumn("load_date", to_utc_date("ingestion_timestamp"))
    pending_days = sorted(
        set(get_partition_values(dated_sales, "load_date"))
        - warehouse.marks(_BACKFILLED)
    )

    for offset in range(0, len(pending_days), days_per_merge):
        days = pending_days[offset : offset + days_per_merge]
        batch_sales = dated_sales.filter(in_partitions("load_date", days)).drop(
            "load_date"
        )
        with scratch_scope():
            # Write the log first, as it needs the pre-merge fact table. Retries keep its entries.
            logged_days = get_partition_values(
                warehouse.read_for_update(BACKFILL_LOG), "load_date"
            )
            new_days = sorted(set(days) - set(logged_days))
            changes = compute_changes_by_load_day(
                warehouse.read_for_update(FACT), batch_sales
            )
            changes = changes.filter(in_partitions("load_date", new_days))
            warehouse.replace_where(BACKFILL_LOG, "load_date", new_days, changes)
            upsert_sales(warehouse, batch_sales, versions, may_overlap=may_overlap)
        for day in days:
            warehouse.mark(_BACKFILLED, day)
    return warehouse.read_for_update(BACKFILL_LOG)


@contextmanager
def summary_kept_current(
    warehouse: Warehouse, days: Partitions = (_ALL_DAYS,)
) -> Iterator[None]:
    """Refresh the daily summary, if it exists, after a block that updates the given fact ``days``.

    The days are marked as pending on entry, so if the block fails, the next update refreshes them.
    """
    if not warehouse.is_written(DAILY_SALES):
        yield
        return
    with warehouse.owing(DAILY_SALES.name, days) as pending_days:
        yield
        refresh_daily_sales(
            warehouse, None if _ALL_DAYS in pending_days else list(pending_days)
        )


def start_daily_sales(warehouse: Warehouse) -> None:
    """Initialize the daily summary if it does not exist. Subsequent merges keep it up to date."""
    if not warehouse.is_written(DAILY_SALES):
        refresh_daily_sales(warehouse)


def refresh_daily_sales(warehouse: Warehouse, days: Partitions | None = None) -> None:
    """Recompute the daily summary from the fact table for ``days``, or for all days by default."""
    summary = daily_sales(warehouse.read(FACT, days))
    if days is None:
        warehouse.replace(DAILY_SALES, summary)
    else:
        warehouse.replace_where(DAILY_SALES, _PARTITION_COLUMN, days, summary)


def _find_affected_partitions(
    matches: DataFrame, incoming: DataFrame
) -> dict[str | None, bool]:
    """Map each date in either DataFrame to whether its ``matches`` may outrank an incoming row.

    Ingestion time is the first sort key, so a row ingested before all ``incoming`` rows cannot.
    """
    ingested_at = "unix_micros(ingestion_timestamp)"
    existing_times = matches.selectExpr(
        _PARTITION_COLUMN, f"{ingested_at} AS stored_at"
    )
    incoming_times = incoming.selectExpr(
        _PARTITION_COLUMN, f"coalesce({ingested_at}, {_MIN_TIMESTAMP}) AS delivered_at"
    )
    day_stats = (
        existing_times.unionByName(incoming_times, allowMissingColumns=True)
        .groupBy(col(_PARTITION_COLUMN).cast("string"))
        .agg(F.max("stored_at"), F.min("delivered_at"))
        .collect()
    )
    min_incoming_ts = min(
        (ts for _, _, ts in day_stats if ts is not None), default=None
    )
    return {
        day: max_ts is not None and max_ts >= min_incoming_ts
        for day, max_ts, _ in day_stats
    }


def _later_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing rows that outrank the matching incoming row in deduplication order."""
    sort_key = f"struct({', '.join(DEDUP_ORDER_COLUMNS)})"
    incoming_keys = incoming.selectExpr(*_MERGE_KEYS, f"{sort_key} AS _delivered")
    return lookup_join(
        existing,
        incoming_keys,
        _MERGE_KEYS,
        "left_semi",
        condition=f"{sort_key} > _delivered",
    )
