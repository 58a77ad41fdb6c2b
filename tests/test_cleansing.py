"""Tests for rejection reasons, the quarantine view, quarantine replay and retention."""

from __future__ import annotations

import pytest

from tests.support import (
    InjectedFailure,
    at,
    row_multiset,
    list_data_files,
    create_df,
    feb_date,
    inject_failure,
    till_event,
    web_order,
)
from tillhouse.operators.cleansing import (
    ECOMMERCE,
    POS,
    is_clean,
    rejected_rows,
    rejection_reason,
)
from tillhouse.plans.build import define_quarantine_view, write_quarantine_tables
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.retention import purge
from tillhouse.plans.runs import Run
from tillhouse.tables import CLEAN_ORDERS, CLEAN_POS, QUARANTINE_POS, STG_POS

POS_CASES = [
    (
        {"amount": 0.0, "customer_id": "", "transaction_id": None, "product_id": None},
        None,
    ),
    ({"amount": -5.0, "event_type": "return"}, None),
    ({"event_type": None, "store_id": "\u200b"}, None),
    ({"customer_id": None, "store_id": ""}, "NULL_CUSTOMER_ID"),
    ({"store_id": " \t\u00a0\u3000\n", "amount": None}, "EMPTY_STORE_ID"),
    ({"store_id": None}, "EMPTY_STORE_ID"),
    ({"amount": None, "quantity": None}, "INVALID_AMOUNT"),
    ({"quantity": None, "amount": -1.0}, "INVALID_QUANTITY"),
    (
        {"amount": -1.0, "event_type": "RETURN", "quantity": 0},
        "NEGATIVE_PURCHASE_AMOUNT",
    ),
    ({"quantity": 0, "event_timestamp": None}, "INVALID_QUANTITY_RANGE"),
    ({"event_timestamp": None, "transaction_date": None}, "NULL_TIMESTAMP"),
    ({"transaction_date": None, "unit_price": None}, "NULL_TRANSACTION_DATE"),
    ({"unit_price": None}, "UNKNOWN_REJECTION"),
    ({"amount": -1.0, "event_type": None}, "UNKNOWN_REJECTION"),
]
ORDER_CASES = [
    (
        {"total_amount": 0.0, "order_id": "", "order_date": None, "unit_price": None},
        None,
    ),
    ({"customer_id": None, "order_id": None}, "NULL_CUSTOMER_ID"),
    ({"order_id": None, "total_amount": None}, "NULL_ORDER_ID"),
    ({"total_amount": None, "quantity": 0}, "INVALID_AMOUNT"),
    ({"total_amount": -0.01, "quantity": 0}, "NEGATIVE_AMOUNT"),
    ({"quantity": 0, "event_timestamp": None}, "INVALID_QUANTITY"),
    ({"event_timestamp": None, "quantity": None}, "NULL_TIMESTAMP"),
    ({"quantity": None}, "UNKNOWN_REJECTION"),
]


def _write_quarantines(warehouse, pos_events, orders=()):
    spark = warehouse.spark
    staged_dfs = create_df(spark, "pos_events", pos_events), create_df(
        spark, "ecommerce_orders", orders
    )
    write_quarantine_tables(warehouse, *staged_dfs, Run())


@pytest.mark.parametrize(
    ("channel", "table", "make", "cases"),
    [
        (POS, "pos_events", till_event, POS_CASES),
        (ECOMMERCE, "ecommerce_orders", web_order, ORDER_CASES),
    ],
    ids=["pos", "ecommerce"],
)
def test_assigns_first_matching_rejection_reason_or_marks_clean(
    spark, channel, table, make, cases
):
    staged_df = create_df(spark, table, [make(**changes) for changes, _ in cases])
    actual = staged_df.select(rejection_reason(channel), is_clean(channel)).collect()
    assert [tuple(row) for row in actual] == [
        (reason, reason is None) for _, reason in cases
    ]


@pytest.mark.parametrize("view", ["rejects", "default.stored_rejects"])
def test_quarantine_view_reflects_table_updates(spark, warehouse, view):
    _write_quarantines(warehouse, [])
    define_quarantine_view(warehouse, view)
    assert spark.table(view).count() == 0
    _write_quarantines(
        warehouse, [till_event(amount=None)], [web_order(quantity=0)] * 2
    )
    assert [row[:3] for row in spark.table(view).collect()] == [
        ("ECOMMERCE", "INVALID_QUANTITY", 2),
        ("POS", "INVALID_AMOUNT", 1),
    ]


@pytest.mark.parametrize(
    "stop", [("write_batch", CLEAN_POS), ("replace_where", QUARANTINE_POS)]
)
def test_replay_releases_rows_exactly_once_after_failure(spark, warehouse, stop):
    _write_quarantines(
        warehouse, [till_event(amount=None)] * 2, [web_order(total_amount=-1.0)]
    )
    fixes = [
        ("pos", "T1", 1),
        ("pos", "T1", 2),
        ("pos", "T2", -1),
        ("ecommerce", "O1", 3),
    ]
    fixes_df = create_df(
        spark,
        "quarantine_fixes",
        [
            dict(
                fix_id=n,
                source_system=source,
                record_id=record_id,
                amount=amount,
                fixed_at=at(1),
            )
            for n, (source, record_id, amount) in enumerate(fixes)
        ],
    )
    with inject_failure(*stop), pytest.raises(InjectedFailure):
        replay_quarantine(warehouse, fixes_df, Run())
    next_batch_df = create_df(
        spark, "pos_events", [till_event(transaction_id="T2", amount=None)]
    )
    warehouse.write_batch(
        QUARANTINE_POS, rejected_rows(next_batch_df, POS, at(2)), "next-load"
    )

    for _ in range(2):
        replay_quarantine(warehouse, fixes_df, Run())
        assert row_multiset(warehouse.read(CLEAN_POS), "transaction_id", "amount") == {
            ("T1", 2.0): 2
        }
        assert row_multiset(warehouse.read(CLEAN_ORDERS), "total_amount") == {3.0: 1}
        still_rejected = row_multiset(
            warehouse.read(QUARANTINE_POS), "rejection_reason"
        )
        assert still_rejected == {"NEGATIVE_PURCHASE_AMOUNT": 1}


def test_purge_rewrites_only_batches_with_expired_rows(spark, warehouse):
    batches = {"old": [at(1)], "mixed": [at(8, microseconds=-1), at(8)], "new": [at(9)]}
    for batch_id, timestamps in batches.items():
        rows = [till_event(ingestion_timestamp=timestamp) for timestamp in timestamps]
        warehouse.write_batch(STG_POS, create_df(spark, "pos_events", rows), batch_id)
    unexpired_files = list_data_files(warehouse, STG_POS, "*=new")

    purge_summary = purge(warehouse, feb_date(15), [(STG_POS, 7)])
    assert row_multiset(purge_summary) == {(feb_date(15), STG_POS.name, 2, 2, at(8)): 1}
    assert row_multiset(warehouse.read(STG_POS), "ingestion_timestamp") == {
        at(8): 1,
        at(9): 1,
    }
    assert list_data_files(warehouse, STG_POS, "*=new") == unexpired_files

    purge(warehouse, feb_date(28), [(STG_POS, 7)])
    purged_df = spark.read.parquet(warehouse.path(STG_POS))
    assert purged_df.count() == 0 and set(STG_POS.columns) < set(purged_df.columns)
