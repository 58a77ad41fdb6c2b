"""Test customer history and the sales fact table on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import UTC, datetime
from unittest.mock import patch

import pytest

from tests.support import (
    InjectedFailure,
    assert_same_rows,
    at,
    row_multiset,
    export,
    list_data_files,
    create_df,
    local_path,
    feb_date,
    inject_failure,
    fact_sale,
    till_event,
    customer_version,
    web_order,
)
from tillhouse.operators.customers import (
    build_customer_dimension,
    customer_history,
    build_customer_versions,
    find_missing_customers,
)
from tillhouse.operators.monitoring import find_load_gaps
from tillhouse.operators.sales import clean_sales, fact_rows
from tillhouse.plans import fact_updates
from tillhouse.plans.build import store_customers, write_fact_table
from tillhouse.plans.customer_updates import merge_customers, repair_history
from tillhouse.plans.fact_ids import maintain_fact_id_index
from tillhouse.plans.refresh import adopt, refresh_warehouse
from tillhouse.plans.repair import repair_warehouse
from tillhouse.plans.runs import Run
from tillhouse.tables import (
    DAILY_SALES,
    DIM_CUSTOMERS,
    FACT,
    REMOVED_SALES,
    REMOVED_VERSIONS,
    SALES_WITHOUT_ID,
    UNUSABLE_CUSTOMER_ROWS,
)

VERSION_COLUMNS = ("loyalty_status", "valid_from", "valid_to")


def _build_clean_sales(spark, pos_events, orders=()):
    return clean_sales(
        create_df(spark, "pos_events", pos_events),
        create_df(spark, "ecommerce_orders", orders),
    )


def _store_sales(warehouse, **day_by_id):
    sales = [
        fact_sale(transaction_id, day) for transaction_id, day in day_by_id.items()
    ]
    warehouse.replace(FACT, create_df(warehouse.spark, "prior_facts", sales))


def _merge_pos_sales(warehouse, *pos_events):
    versions = create_df(warehouse.spark, "prior_customers", [])
    return fact_updates.merge_sales(
        warehouse, _build_clean_sales(warehouse.spark, pos_events), versions
    )


def _build_fact_batch(spark, *pos_events):
    return fact_rows(
        _build_clean_sales(spark, pos_events), create_df(spark, "prior_customers", [])
    )


def test_only_tracked_column_changes_create_new_versions(spark, warehouse):
    exports = [
        export(1, "Bronze"),
        export(2, "Bronze", membership_tier="student"),
        export(3, None),
        export(4, "Silver", ingestion_timestamp=at(5)),
        export(4, "Bronze", ingestion_timestamp=at(6)),
        export(None, "Gold"),
    ]
    store_customers(warehouse, create_df(spark, "crm_customers", exports))
    stored = warehouse.read(DIM_CUSTOMERS)
    assert row_multiset(stored.filter("customer_sk >= 0"), *VERSION_COLUMNS) == {
        ("Bronze", at(1), at(3)): 1,
        (None, at(3), at(4)): 1,
        ("Bronze", at(4), None): 1,
    }
    unknown_member = stored.filter("customer_sk < 0")
    assert row_multiset(unknown_member, "customer_sk", "customer_id") == {
        (-1, "UNKNOWN"): 1
    }
    assert row_multiset(warehouse.read(UNUSABLE_CUSTOMER_ROWS), "loyalty_status") == {
        "Gold": 1
    }


def test_history_can_be_filtered_by_customer(spark):
    other_customer = customer_version(4, 1, None, customer_id="C2")
    rows = [
        customer_version(1, 5, None),
        customer_version(2, 1, 5),
        customer_version(3, 1, 2),
        other_customer,
    ]
    history = customer_history(
        create_df(spark, "prior_customers", rows), "C1"
    ).collect()
    assert [row.version_no for row in history] == [1, 1, 2]


def test_customer_merge_ignores_stale_snapshots_and_is_idempotent(spark, warehouse):
    warehouse.replace(
        DIM_CUSTOMERS,
        create_df(spark, "prior_customers", [customer_version(1, 5, None)]),
    )
    rows = [
        export(5, "Stale"),
        export(6, "Bronze"),
        export(7, "Gold"),
        export(8, "Bronze"),
    ]
    exports = create_df(spark, "crm_customers", rows)
    assert row_multiset(
        merge_customers(warehouse, exports), *VERSION_COLUMNS, "action"
    ) == {
        ("Bronze", at(5), at(7), "EXPIRED"): 1,
        ("Gold", at(7), at(8), "INSERTED"): 1,
        ("Bronze", at(8), None, "INSERTED"): 1,
    }
    after_first_merge = row_multiset(warehouse.read(DIM_CUSTOMERS))
    assert row_multiset(merge_customers(warehouse, exports), "action") == {"KEPT": 3}
    assert row_multiset(warehouse.read(DIM_CUSTOMERS)) == after_first_merge


def test_point_in_time_join_treats_valid_from_as_inclusive(spark, warehouse):
    store_customers(
        warehouse, create_df(spark, "crm_customers", [export(2, "A"), export(5, "B")])
    )
    event_times = {
        "early": at(1),
        "before": at(5, microseconds=-1),
        "exact": at(5),
        None: at(5),
    }
    pos_events = [
        till_event(transaction_id=transaction_id, event_timestamp=ts)
        for transaction_id, ts in event_times.items()
    ]
    sentinel_id_order = web_order(customer_id="UNKNOWN")
    write_fact_table(
        warehouse, _build_clean_sales(spark, pos_events, [sentinel_id_order])
    )
    stored = warehouse.read(FACT)
    matched_versions = stored.selectExpr(
        "transaction_id", "customer_valid_from", "customer_sk < 0"
    )
    assert set(row_multiset(matched_versions)) == {
        ("early", None, True),
        ("before", at(2), False),
        ("exact", at(5), False),
        ("O1", None, True),
    }
    assert warehouse.read(SALES_WITHOUT_ID).count() == 1


def test_history_repair_retried_after_failure_matches_full_rebuild(spark, warehouse):
    other_customer = {"customer_id": "C2"}
    initial_exports = create_df(
        spark,
        "crm_customers",
        [export(2, "A"), export(9, "A"), export(4, "A", **other_customer)],
    )
    late_exports = create_df(
        spark, "crm_customers", [export(5, "B"), export(1, "A", **other_customer)]
    )
    pos_events = [
        till_event(
            transaction_id=f"{customer_id}-{day}",
            customer_id=customer_id,
            event_timestamp=at(day),
        )
        for customer_id in ("C1", "C2", "C3")
        for day in (3, 6, 10)
    ]
    sales = _build_clean_sales(spark, pos_events)
    exports = initial_exports.union(late_exports)
    store_customers(warehouse, initial_exports)
    write_fact_table(warehouse, sales)
    with inject_failure("replace", DIM_CUSTOMERS), pytest.raises(InjectedFailure):
        repair_history(warehouse, exports, late_exports)

    rekeyed_sales = repair_history(warehouse, exports, late_exports)
    assert set(row_multiset(rekeyed_sales, "transaction_id")) == {
        "C1-6",
        "C1-10",
        "C2-3",
        "C2-6",
        "C2-10",
    }
    assert_same_rows(warehouse.read(DIM_CUSTOMERS), build_customer_dimension(exports))
    assert_same_rows(
        warehouse.read(FACT), fact_rows(sales, build_customer_versions(exports))
    )
    assert repair_history(warehouse, exports, late_exports).isEmpty()


def test_correction_moves_sale_and_updates_summary_without_rewriting_other_partitions(
    spark, warehouse
):
    prior_facts = [fact_sale("T1", 1), fact_sale("T1", None), *[fact_sale("T2", 2)] * 2]
    warehouse.replace(FACT, create_df(spark, "prior_facts", prior_facts))
    fact_updates.refresh_daily_sales(warehouse)
    untouched_files = list_data_files(warehouse, FACT, "*-02")

    versions = create_df(spark, "prior_customers", [])
    merge_result = fact_updates.merge_sales(
        warehouse, _build_clean_sales(spark, [till_event()]), versions
    )
    fact_updates.refresh_daily_sales(warehouse, merge_result.days)
    assert row_multiset(warehouse.read(DAILY_SALES)) == {
        (feb_date(2), 4.0, 2): 1,
        (feb_date(10), 5.0, 1): 1,
    }

    stale_event = till_event(transaction_date=feb_date(3), ingestion_timestamp=at(3))
    fact_updates.merge_sales(
        warehouse, _build_clean_sales(spark, [stale_event]), versions
    )
    stored = row_multiset(warehouse.read(FACT), "transaction_id", "transaction_date")
    assert stored == {("T1", feb_date(10)): 1, ("T2", feb_date(2)): 2}
    assert list_data_files(warehouse, FACT, "*-02") == untouched_files


def test_append_previous_day_is_idempotent(spark, warehouse):
    warehouse.replace(FACT, create_df(spark, "prior_facts", [fact_sale("T1", 10)]))
    files_before = list_data_files(warehouse, FACT)
    other_day_event = till_event(transaction_id="T3", transaction_date=feb_date(9))
    batch = _build_fact_batch(
        spark, till_event(), till_event(transaction_id="T2"), other_day_event
    )
    appended_counts = [
        fact_updates.append_previous_day(warehouse, batch, feb_date(11)).count()
        for _ in range(2)
    ]
    assert appended_counts == [1, 0]
    stored = row_multiset(warehouse.read(FACT), "transaction_id", "total_amount")
    assert stored == {("T1", 2.0): 1, ("T2", 5.0): 1}
    assert files_before < list_data_files(warehouse, FACT)


def test_backfill_resumes_from_last_stored_load_date(spark, warehouse):
    event_specs = [
        ("T1", 1, 5.0),
        ("T1", 1, 6.0),
        ("T2", 2, 1.0),
        ("T1", 4, 9.0),
        ("T3", 5, 0.5),
    ]
    pos_events = [
        till_event(
            transaction_id=transaction_id, ingestion_timestamp=at(day), amount=amount
        )
        for transaction_id, day, amount in event_specs
    ]
    sales = _build_clean_sales(spark, pos_events)
    versions = create_df(spark, "prior_customers", [])
    assert (
        fact_updates.backfill(warehouse, sales, versions, before=feb_date(2)).count()
        == 1
    )
    with inject_failure("rewriting", FACT), pytest.raises(InjectedFailure):
        fact_updates.backfill(warehouse, sales, versions)

    log = fact_updates.backfill(warehouse, sales, versions, days_per_merge=2)
    assert sorted(row_multiset(log).elements()) == [
        (feb_date(1), 2, 1, 0, 1, 6.0),
        (feb_date(2), 1, 1, 0, 2, 7.0),
        (feb_date(4), 1, 0, 1, 2, 10.0),
        (feb_date(5), 1, 1, 0, 3, 10.5),
    ]
    assert_same_rows(warehouse.read(FACT), fact_rows(sales, versions))


def test_refresh_can_be_retried_after_failure_between_merges(spark, warehouse):
    facts = create_df(spark, "prior_facts", [fact_sale("T0", 1)])
    adopt(
        warehouse,
        facts,
        create_df(spark, "prior_customers", [customer_version(1, 1, None)]),
    )
    staged = (
        create_df(spark, "pos_events", [till_event()]),
        create_df(spark, "ecommerce_orders", [web_order(event_timestamp=at(2))]),
        create_df(spark, "crm_customers", [export(5, "Gold")]),
    )
    with inject_failure("rewriting", FACT), pytest.raises(InjectedFailure):
        refresh_warehouse(warehouse, *staged, Run())
    for _ in range(2):
        refresh_warehouse(warehouse, *staged, Run())
        history = row_multiset(warehouse.read(DIM_CUSTOMERS), *VERSION_COLUMNS)
        unknown_member = (None, datetime.fromtimestamp(0, UTC), None)
        assert history == {
            ("Bronze", at(1), at(5)): 1,
            ("Gold", at(5), None): 1,
            unknown_member: 1,
        }
        stored = row_multiset(
            warehouse.read(FACT), "transaction_id", "customer_valid_from"
        )
        assert stored == {("T0", None): 1, ("O1", at(1)): 1, ("T1", at(5)): 1}


def test_backfill_loads_earlier_dates_after_another_job_merges_a_later_date(
    spark, warehouse
):
    event_specs = [("T1", 11, 1.0), ("T2", 12, 2.0), ("T3", 12, 3.0), ("T3", 13, 30.0)]
    pos_events = [
        till_event(
            transaction_id=transaction_id, ingestion_timestamp=at(day), amount=amount
        )
        for transaction_id, day, amount in event_specs
    ]
    versions = create_df(spark, "prior_customers", [])
    fact_updates.upsert_sales(
        warehouse, _build_clean_sales(spark, pos_events[-1:]), versions
    )
    log = fact_updates.backfill(
        warehouse, _build_clean_sales(spark, pos_events), versions
    )
    assert sorted(row_multiset(log, "load_date", "fact_rows", "fact_revenue")) == [
        (feb_date(11), 2, 31.0),
        (feb_date(12), 3, 33.0),
        (feb_date(13), 3, 33.0),
    ]
    assert sorted(row_multiset(warehouse.read(FACT), "total_amount").elements()) == [
        1.0,
        2.0,
        30.0,
    ]


def test_merging_newer_records_skips_ranking_stored_rows(warehouse):
    _merge_pos_sales(
        warehouse,
        till_event(),
        till_event(transaction_id="KEPT", ingestion_timestamp=at(20)),
    )
    correction = till_event(
        amount=1.0, transaction_date=feb_date(9), ingestion_timestamp=at(11)
    )
    with patch.object(fact_updates, "_later_deliveries", side_effect=InjectedFailure):
        _merge_pos_sales(
            warehouse, correction, correction, till_event(transaction_id=None)
        )
    stored = row_multiset(
        warehouse.read(FACT), "transaction_id", "transaction_date", "total_amount"
    )
    assert stored == {("T1", feb_date(9), 1.0): 1, ("KEPT", feb_date(10), 5.0): 1}


@pytest.mark.parametrize(
    ("stored_at", "delivered_at", "amount"),
    [
        (at(11), at(11), 5.0),
        (at(12), at(11), 5.0),
        (at(11), None, 5.0),
        (None, None, 1.0),
    ],
)
def test_merge_ranks_equal_earlier_and_null_ingestion_timestamps(
    warehouse, stored_at, delivered_at, amount
):
    _merge_pos_sales(warehouse, till_event(ingestion_timestamp=stored_at))
    other_event = till_event(transaction_id="T2", ingestion_timestamp=at(20))
    _merge_pos_sales(
        warehouse, till_event(amount=1.0, ingestion_timestamp=delivered_at), other_event
    )
    stored = row_multiset(warehouse.read(FACT), "transaction_id", "total_amount")
    assert stored == {("T1", amount): 1, ("T2", 5.0): 1}


def test_daily_summary_recovers_after_failure_between_merge_and_refresh(
    spark, warehouse
):
    warehouse.replace(FACT, create_df(spark, "prior_facts", [fact_sale("T1", 1)]))
    fact_updates.refresh_daily_sales(warehouse)
    corrected_sales = _build_clean_sales(spark, [till_event()])
    versions = create_df(spark, "prior_customers", [])
    with inject_failure("replace_where", DAILY_SALES), pytest.raises(InjectedFailure):
        fact_updates.merge_sales(warehouse, corrected_sales, versions)
    assert row_multiset(warehouse.read(DAILY_SALES)) == {(feb_date(1), 2.0, 1): 1}
    fact_updates.merge_sales(warehouse, corrected_sales, versions)
    assert row_multiset(warehouse.read(DAILY_SALES)) == {(feb_date(10), 5.0, 1): 1}


def test_next_writer_completes_interrupted_merge_commit(warehouse):
    _store_sales(warehouse, T1=1, T2=10)
    with inject_failure("_empty_partitions", FACT), pytest.raises(InjectedFailure):
        _merge_pos_sales(warehouse, till_event(), till_event(transaction_id="T3"))
    # Simulate a crash between dropping the old partition and moving the new one into place.
    table_dir = local_path(warehouse.path(FACT))
    partition = f"transaction_date={feb_date(10)}"
    (table_dir / ".spark-staging-1").mkdir()
    (table_dir / partition).rename(table_dir / ".spark-staging-1" / partition)
    stored = row_multiset(
        warehouse.read_for_update(FACT), "transaction_id", "transaction_date"
    )
    assert stored == {
        (transaction_id, feb_date(10)): 1 for transaction_id in ("T1", "T2", "T3")
    }


def test_merge_with_id_index_reads_only_affected_partitions(spark, warehouse):
    def merge_correction(transaction_id):
        return set(
            _merge_pos_sales(warehouse, till_event(transaction_id=transaction_id)).days
        )

    _store_sales(warehouse, T1=1, T2=2)
    maintain_fact_id_index(warehouse)
    [unaffected_file] = list_data_files(warehouse, FACT, "*-02")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"corrupted on purpose")
    assert merge_correction("T1") == {str(feb_date(1)), str(feb_date(10))}

    unaffected_file.write_bytes(original_bytes)
    warehouse.append(FACT, create_df(spark, "prior_facts", [fact_sale("UNLISTED", 3)]))
    assert merge_correction("UNLISTED") == {str(feb_date(3)), str(feb_date(10))}


def test_single_customer_change_rewrites_only_its_bucket(spark, warehouse):
    exports = [export(1, "Bronze", customer_id=f"C{n}") for n in range(40)]
    store_customers(warehouse, create_df(spark, "crm_customers", exports))
    files_before = set(warehouse.read(DIM_CUSTOMERS).inputFiles())
    merge_customers(warehouse, create_df(spark, "crm_customers", [export(5, "Gold")]))
    merged = warehouse.read(DIM_CUSTOMERS)
    assert (
        len(files_before) == DIM_CUSTOMERS.buckets
        and len(files_before - set(merged.inputFiles())) == 1
    )
    assert merged.count() == 42 and all(
        local_path(file).exists() for file in files_before
    )


def test_warehouse_repair_records_each_removed_row_once_after_two_failures(
    spark, warehouse
):
    facts = [
        *[fact_sale("T1", 1, customer_sk=1, created_at=at(6))] * 2,
        fact_sale("T1", 1, total_amount=None, created_at=at(9)),
        fact_sale("T2", 2, customer_sk=77),
    ]
    history = [
        customer_version(1, 1, None),
        customer_version(2, 1, 0),
        customer_version(3, 5, 6),
    ]
    adopt(
        warehouse,
        create_df(spark, "prior_facts", facts),
        create_df(spark, "prior_customers", history),
    )
    for table in (FACT, DIM_CUSTOMERS):
        with inject_failure("replace", table), pytest.raises(InjectedFailure):
            repair_warehouse(warehouse, Run())
    repair_warehouse(warehouse, Run())

    keys = row_multiset(warehouse.read(FACT), "transaction_id", "customer_sk")
    assert keys == {("T1", 3): 1, ("T2", -1): 1}
    versions = row_multiset(
        warehouse.read(DIM_CUSTOMERS), "customer_sk", "valid_to", "is_current"
    )
    assert versions == {(2, at(5), False): 1, (3, None, True): 1, (-1, None, True): 1}
    assert row_multiset(warehouse.read(REMOVED_SALES), "reason") == {
        "DUPLICATE": 1,
        "CRITICAL_NULL": 1,
    }
    assert row_multiset(warehouse.read(REMOVED_VERSIONS), "customer_sk") == {1: 1}


def test_late_arriving_export_does_not_mask_missing_customers(spark):
    def build_full_export(day, load_day, customer_ids):
        return [
            export(day, "Gold", customer_id=c, ingestion_timestamp=at(load_day))
            for c in customer_ids
        ]

    rows = [
        *build_full_export(1, 1.1, "ABC"),
        *build_full_export(9, 9.1, "A"),
        *build_full_export(2, 9.7, "AB"),
    ]
    result = find_missing_customers(create_df(spark, "crm_customers", rows))
    assert set(row_multiset(result)) == {("B", feb_date(2), 7), ("C", feb_date(1), 8)}


@pytest.mark.parametrize(
    ("load_hours", "gaps"),
    [
        ([2, 3.5, 3.9, 6, 50], [(0, 2), (4, 6), (7, 10)]),
        ([], [(0, 10)]),
        (range(10), []),
    ],
)
def test_load_gaps_are_detected_when_feed_starts_late_stops_or_never_loads(
    spark, load_hours, gaps
):
    loads = create_df(
        spark, "ingestion_timestamp timestamp", [(at(1, hours=h),) for h in load_hours]
    )
    result = find_load_gaps(loads, "tills", 1, at(1), at(1, hours=10.5))
    assert sorted(row_multiset(result)) == [
        ("tills", at(1, hours=start), at(1, hours=end), end - start)
        for start, end in gaps
    ]
