"""Test that streams match batch results regardless of ordering, batch boundaries and restarts."""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import generate_edge_case_inputs
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    row_multiset,
    export,
    create_df,
    local_path,
    feb_date,
    run_sql,
    till_event,
    write_inputs,
)
from tillhouse import tables
from tillhouse.plans.build import store_customers
from tillhouse.queries import streams_sql as sql
from tillhouse.sources.datasets import read_table, stream_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import dashboards, live, tills
from tillhouse.streaming.customers import start_customer_history
from tillhouse.streaming.sinks import COMPACTED_BATCH, MicroBatch

_ROUTED_SQL = f"FROM ({sql.STREAM_POS_TO_TABLES}) WHERE rejection_reason"
_CLEAN_SQL = f"SELECT * EXCLUDE (rejection_reason) {_ROUTED_SQL} IS NULL"
_INVALID_SQL = (
    f"FROM pos_messages ANTI JOIN ({sql.STREAM_POS_EVENTS}) USING (message_id)"
)
_LATE_SQL = f"""FROM ({sql.STREAM_POS_EVENTS})
    WHERE event_timestamp IS NULL OR published_at > event_timestamp + INTERVAL 48 HOUR"""
_DIMENSION_SQL = f"""{sql.STREAM_CUSTOMER_HISTORY} UNION ALL BY NAME
    SELECT -1 customer_sk, 'UNKNOWN' customer_id, to_timestamp(0) valid_from, true is_current"""

# Maps each stream's start function to its (output table, reference SQL) pairs.
STREAMS = {
    tills.start_event_log: [
        (tills.POS_EVENTS, sql.STREAM_POS_EVENTS),
        (tills.INVALID_MESSAGES, _INVALID_SQL),
    ],
    tills.start_routing: [
        (tills.CLEAN_EVENTS, _CLEAN_SQL),
        (tills.REJECTED_EVENTS, f"{_ROUTED_SQL} IS NOT NULL"),
        (tills.INVALID_MESSAGES, _INVALID_SQL),
    ],
    tills.start_dedup: [
        (tills.DISTINCT_EVENTS, sql.STREAM_DEDUP),
        (tills.LATE_EVENTS, _LATE_SQL),
    ],
    tills.start_fact_upsert: [
        (tables.FACT, sql.STREAM_FACT_UPSERT),
        (
            tables.SALES_WITHOUT_ID,
            f"SELECT customer_id FROM ({_CLEAN_SQL} AND transaction_id IS NULL)",
        ),
        (tills.REJECTED_EVENTS, f"{_ROUTED_SQL} IS NOT NULL"),
    ],
    dashboards.start_hourly_sales: [
        (dashboards.HOURLY_SALES, sql.STREAM_SALES_METRICS)
    ],
    live.start_live_sales: [(live.LIVE_SALES, sql.STREAM_LIVE_SALES)],
    dashboards.start_tier_sales: [(dashboards.TIER_SALES, sql.STREAM_SALES_BY_TIER)],
    dashboards.start_fault_alerts: [
        (dashboards.HOURLY_MESSAGE_ERRORS, sql.STREAM_QUARANTINE_ALERTS)
    ],
    start_customer_history: [(tables.DIM_CUSTOMERS, _DIMENSION_SQL)],
}


def _run_with_injected_failure(spark, start, rows, folder: str, own: Path) -> Warehouse:
    """Stream shuffled rows in three micro-batches, simulating a crash just before a commit."""
    warehouse = Warehouse(spark, str(own / "warehouse"))
    source = "crm_customers" if start is start_customer_history else "pos_messages"
    if start in (tills.start_fact_upsert, dashboards.start_tier_sales):
        store_customers(warehouse, read_table(spark, folder, "crm_customers"))
    shuffled_rows = Random(1).sample(rows[source], len(rows[source]))
    source_dir = own / f"{source}.parquet"
    source_dir.mkdir()

    def process_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(
                create_arrow_table(source, shuffled_rows[batch_id::3]),
                source_dir / f"{batch_id}.parquet",
            )
        stream_df = stream_table(spark, str(own), source, files_per_batch=1)
        start(Warehouse(spark, warehouse.root), stream_df).awaitTermination()

    process_batches(0, 1)
    commit_file = max(local_path(warehouse.root).glob("_streams/*/commits/[0-9]"))
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink()
    process_batches(2)
    assert commit_file.with_name("2").exists()
    return warehouse


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    rows = generate_edge_case_inputs(seed=11)
    folder = write_inputs(tmp_path_factory.mktemp("inputs"), **rows)
    with ThreadPoolExecutor(4) as pool:
        futures = {
            start: pool.submit(
                _run_with_injected_failure,
                spark,
                start,
                rows,
                folder,
                tmp_path_factory.mktemp("stream"),
            )
            for start in STREAMS
        }
        yield folder, futures


@pytest.mark.parametrize("start", STREAMS)
def test_stream_matches_batch_result_after_restart_and_replay(finished, start):
    folder, futures = finished
    warehouse = futures[start].result()
    for table, statement in STREAMS[start]:
        expected = run_sql(folder, statement)
        assert expected.num_rows > 0
        assert_same_rows(warehouse.read(table).select(*expected.column_names), expected)


def _create_pos_stream(spark, folder: Path, timestamps):
    """Create a POS stream with one single-sale micro-batch per timestamp.

    Each timestamp is used as both the event time and the publish time.
    """
    (folder / "pos_messages.parquet").mkdir()
    for index, timestamp in enumerate(timestamps):
        message = (
            index,
            timestamp,
            json.dumps(till_event(timestamp=timestamp), default=str),
        )
        path = folder / "pos_messages.parquet" / f"{index}.parquet"
        pq.write_table(create_arrow_table("pos_messages", [message]), path)
        os.utime(path, (at(1, seconds=index).timestamp(),) * 2)
    return stream_table(spark, str(folder), "pos_messages", files_per_batch=1)


def test_live_stream_counts_messages_once_despite_late_arrival_and_state_eviction(
    spark, warehouse, tmp_path
):
    messages_df = _create_pos_stream(spark, tmp_path, [at(28), at(27), at(1), at(28)])
    live.start_live_sales(
        warehouse, messages_df, horizon="1 millisecond"
    ).awaitTermination()
    hourly_counts = row_multiset(
        warehouse.read(live.LIVE_SALES), "window_start", "transaction_count"
    )
    assert hourly_counts == {(at(day), 1): 1 for day in (1, 27, 28)}


def test_live_stream_skips_duplicate_lookup_for_recent_messages(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.delattr(MicroBatch, "_lookalikes")
    now = datetime.now(UTC)
    messages_df = _create_pos_stream(
        spark, tmp_path, [now, now - timedelta(seconds=1), now]
    )
    live.start_live_sales(warehouse, messages_df).awaitTermination()
    assert (
        sum(
            row_multiset(
                warehouse.read(live.LIVE_SALES), "transaction_count"
            ).elements()
        )
        == 2
    )


def test_dashboard_stays_readable_and_compacts_closed_date_partitions(
    spark, warehouse, tmp_path
):
    messages_df = _create_pos_stream(
        spark, tmp_path, [at(day) for day in (1, 1.5, 2, 3, 4, 5, 1)]
    )
    query = dashboards.start_hourly_sales(warehouse, messages_df)
    row_counts = []
    while not query.awaitTermination(0.2):
        row_counts.append(
            len(
                Warehouse(spark, warehouse.root).read(dashboards.HOURLY_SALES).collect()
            )
        )
    assert row_counts == sorted(row_counts) and len(set(row_counts)) > 2
    assert row_multiset(
        warehouse.read(dashboards.HOURLY_SALES), "transaction_count"
    ) == {1: 6}
    assert warehouse.batches(dashboards.HOURLY_EVENTS, within=str(feb_date(1))) == [
        COMPACTED_BATCH
    ]


def test_customer_stream_extends_batch_loaded_history(spark, warehouse, tmp_path):
    initial_exports = [export(1, "Bronze"), export(2, "Silver")]
    store_customers(warehouse, create_df(spark, "crm_customers", initial_exports))
    folder = write_inputs(tmp_path / "inputs", crm_customers=[export(3, "Gold")])
    crm_df = stream_table(spark, folder, "crm_customers")
    start_customer_history(warehouse, crm_df).awaitTermination()
    tiers = row_multiset(
        warehouse.read(tables.DIM_CUSTOMERS), "loyalty_status", "valid_to"
    )
    assert set(tiers) == {
        ("Bronze", at(2)),
        ("Silver", at(3)),
        ("Gold", None),
        (None, None),
    }
