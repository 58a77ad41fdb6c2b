"""Release quarantined sales that staff have corrected.

Writes are not atomic across tables, so corrected rows are first moved to a release batch within
the quarantine table in a single rewrite. That batch is then copied to the clean table under the
same name and cleared. Both steps are idempotent, so they can be retried after a failure.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.cleansing import (
    CHANNELS,
    FIXABLE_COLUMNS,
    Channel,
    apply_fixes,
    filter_valid_rows,
)
from tillhouse.plans.runs import Run, run_in_parallel
from tillhouse.sources.frames import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import BATCH_COLUMN, Warehouse

_RELEASED_BATCH_PREFIX = "released-"


def replay_quarantine(warehouse: Warehouse, fixes: DataFrame, run: Run) -> DataFrame:
    """Apply fixes to quarantined rows and move those that pass validation to the clean tables.

    Returns every row that was in quarantine, with its updated values and validation result. The
    next daily run or refresh merges the released rows into the fact table.
    """
    tasks = [
        partial(_replay_channel, warehouse, fixes, channel, run) for channel in CHANNELS
    ]
    return union_all(run_in_parallel(warehouse.spark, tasks))


def _replay_channel(
    warehouse: Warehouse, fixes: DataFrame, channel: Channel, run: Run
) -> DataFrame:
    quarantined = warehouse.read_for_update(channel.quarantine_table)
    revalidated = materialize(
        apply_fixes(quarantined.filter("rejection_reason IS NOT NULL"), fixes, channel)
    )
    batch_id = expr(
        f"IF(rejection_reason IS NULL, '{_RELEASED_BATCH_PREFIX}{uuid.uuid4().hex}', {BATCH_COLUMN})"
    )
    updated = revalidated.withColumn(BATCH_COLUMN, batch_id).select(
        *quarantined.columns
    )
    pending_release = quarantined.filter("rejection_reason IS NULL")
    warehouse.replace(channel.quarantine_table, updated.unionByName(pending_release))
    _move_released_rows(warehouse, channel, run)
    return revalidated.selectExpr(
        f"'{channel.source_system}' AS source_system",
        f"{channel.column('transaction_id')} AS record_id",
        "fix_id",
        "old_reason",
        "rejection_reason AS new_reason",
        *(
            f"{channel.column(name)} AS {name}"
            for name in FIXABLE_COLUMNS
            if name != "event_type"
        ),
    )


def _move_released_rows(warehouse: Warehouse, channel: Channel, run: Run) -> None:
    quarantine = channel.quarantine_table
    released_batches = [
        name
        for name in warehouse.batches(quarantine)
        if name.startswith(_RELEASED_BATCH_PREFIX)
    ]
    released = warehouse.read(quarantine, released_batches)
    warehouse.write_batch(
        channel.clean_table, filter_valid_rows(released, channel, run.started_at)
    )
    warehouse.replace_where(
        quarantine, BATCH_COLUMN, released_batches, released.limit(0)
    )
