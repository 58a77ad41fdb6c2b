"""Test warehouse verification using synthetic, deliberately corrupted data."""

from __future__ import annotations

from tests.support import (
    row_multiset,
    with_read_counter,
    create_df,
    fact_sale,
    till_event,
    customer_version,
    web_order,
)
from tillhouse import tables
from tillhouse.plans.build import replace_tables
from tillhouse.plans.verify import build_verification_report
from tillhouse.sources.warehouse import Warehouse


def _store_edge_case_sales(warehouse):
    spark = warehouse.spark
    pos_events = [
        till_event(transaction_id=i) for i in ("T1", "T1", "BOTH", "t2", "", None)
    ]
    orders = [web_order(order_id=i) for i in ("O1", "BOTH")]
    facts = [fact_sale(i, 1) for i in ("T1", "T1", "T1", "T2", "O1", None, None)]
    facts.append(fact_sale("T3", None, customer_sk=9))
    warehouse.create(tables.FACT)
    warehouse.alter(tables.FACT, relax=["transaction_id"])
    replace_tables(
        warehouse,
        (tables.STG_POS, create_df(spark, "pos_events", [*pos_events, till_event()])),
        (tables.CLEAN_POS, create_df(spark, "pos_events", pos_events)),
        (tables.CLEAN_ORDERS, create_df(spark, "ecommerce_orders", orders)),
        (tables.FACT, create_df(spark, "prior_facts", facts)),
        (
            tables.DIM_CUSTOMERS,
            create_df(spark, "prior_customers", [customer_version(1, 5, 4)] * 2),
        ),
    )


def test_report_counts_are_exact_with_null_duplicate_and_cross_source_ids(warehouse):
    _store_edge_case_sales(warehouse)
    assert sorted(
        row
        for row in row_multiset(build_verification_report(warehouse)).elements()
        if row[1]
    ) == [
        ("checks", "critical_nulls", 0),
        ("checks", "customer_foreign_key", 1),
        ("checks", "scd_interval", 2),
        ("checks", "unique_transaction_id", 2),
        ("duplicates", "T1", 3),
        ("lost", "fact_transactions", 3),
        ("lost", "stg_ecommerce_orders", -2),
        ("lost", "stg_pos_transactions", 1),
        ("rows", "clean_ecommerce", 2),
        ("rows", "clean_pos", 6),
        ("rows", "dim_customers_scd2", 2),
        ("rows", "dim_product_scd1", 0),
        ("rows", "fact_transactions", 8),
        ("rows", "quarantine_ecommerce", 0),
        ("rows", "quarantine_pos", 0),
        ("rows", "stg_crm_customers", 0),
        ("rows", "stg_ecommerce_orders", 0),
        ("rows", "stg_erp_inventory", 0),
        ("rows", "stg_pos_transactions", 7),
        ("versions", "C1", 2),
    ]


def test_clean_sale_with_null_id_is_not_reported_missing_from_fact(spark, warehouse):
    assert row_multiset(build_verification_report(warehouse), "row_count") == {0: 18}
    null_id_df = create_df(spark, "pos_events", [till_event(transaction_id=None)])
    warehouse.replace(tables.CLEAN_POS, null_id_df)
    nonzero_rows = {
        row for row in row_multiset(build_verification_report(warehouse)) if row[2]
    }
    assert nonzero_rows == {
        ("rows", "clean_pos", 1),
        ("lost", "stg_pos_transactions", -1),
    }


def test_report_sections_share_table_scans(spark, warehouse, monkeypatch):
    _store_edge_case_sales(warehouse)
    original_read = Warehouse.read_named
    rows_read = {}

    def read_with_counter(self, name):
        counter = rows_read.setdefault(name, spark.sparkContext.accumulator(0))
        return with_read_counter(original_read(self, name), counter)

    monkeypatch.setattr(Warehouse, "read_named", read_with_counter)
    report = row_multiset(build_verification_report(warehouse))
    assert report["duplicates", None, 2] == 1
    row_counts = {item: count for section, item, count in report if section == "rows"}
    assert {
        name: counter.value / row_counts[name] for name, counter in rows_read.items()
    } == {
        "stg_pos_transactions": 1,
        "clean_pos": 1,
        "clean_ecommerce": 1,
        "fact_transactions": 3,
        "dim_customers_scd2": 3,
    }
