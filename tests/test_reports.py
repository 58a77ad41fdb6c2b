"""Test reports against hand-calculated results and check their physical plans."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    row_multiset,
    data_dir,
    create_df,
    feb_date,
    get_physical_plan,
    fact_sale,
)
from tillhouse.functions.money import sum_money
from tillhouse.operators import analytics, star_reports
from tillhouse.operators.customers import build_customer_versions
from tillhouse.operators.sales import fact_rows
from tillhouse.queries import dimensions, facts, ingestion, quality, reports
from tillhouse.sources.datasets import read_table
from tillhouse.tables import FACT


def _create_transactions_df(spark, *sales):
    defaults = {"customer_id": "C1", "sale_date": date(2024, 6, 1), "is_return": False}
    return create_df(spark, "sale_transactions", [defaults | sale for sale in sales])


def test_sum_money_is_exact_and_rounds_half_away_from_zero(spark):
    cases = {
        "tenths": ([0.1] * 1000 + [7e13, -7e13], 100.0),
        "half": ([1.005], 1.01),
        "negative half": ([-1.0, -0.005], -1.01),
        "fractions": ([0.004] * 3, 0.01),
        "nothing": ([None], None),
    }
    rows = [
        (name, amount) for name, (amounts, _) in cases.items() for amount in amounts
    ]
    totals_df = (
        create_df(spark, "name string, x double", rows)
        .groupBy("name")
        .agg(sum_money("x"))
    )
    assert dict(totals_df.collect()) == {
        name: total for name, (_, total) in cases.items()
    }


def test_top_products_breaks_ties_by_lowest_product_id(spark):
    amounts = {"B": 5.0, None: 5.0, "A": 5.0, "C": 9.0, "D": None}
    sales = [
        {"product_id": product, "sale_amount": amount}
        for product, amount in amounts.items()
    ]
    next_year_sale = {
        "product_id": "E",
        "sale_amount": 99.0,
        "sale_date": date(2025, 1, 1),
    }
    top_products_df = analytics.top_products(
        _create_transactions_df(spark, *sales, next_year_sale), 2024, count=3
    )
    assert [row.product_id for row in top_products_df.collect()] == ["C", "A", "B"]


def test_monthly_growth_skips_missing_months_and_is_null_after_zero_total(spark):
    totals = {1: 200.0, 3: 202.01, 4: 0.0, 5: 10.0, 6: None}
    sales = [
        {"sale_date": date(2024, m, 28), "sale_amount": total}
        for m, total in totals.items()
    ]
    growth_rows = analytics.monthly_growth(
        _create_transactions_df(spark, *sales), 2024
    ).collect()
    assert [(row.month, row.mom_percentage_growth) for row in growth_rows] == [
        ("2024-01-01", None),
        ("2024-03-01", 1.01),
        ("2024-04-01", -100.0),
        ("2024-05-01", None),
        ("2024-06-01", None),
    ]


def test_high_value_customer_requires_single_purchase_above_threshold(spark):
    sales_df = _create_transactions_df(
        spark,
        *[{"customer_id": "above", "sale_amount": 100.01}] * 2,
        *[{"customer_id": "exact", "sale_amount": 100.0}] * 2,
        {"customer_id": "unflagged", "sale_amount": 500.0, "is_return": None},
    )
    profile_rows = [
        (name, "X", "Gold", True) for name in ("above", "above", "exact", "unflagged")
    ]
    profiles_df = create_df(spark, "customer_profiles", profile_rows)
    assert analytics.high_value_tier_customers(sales_df, profiles_df).first()[0] == 1


def test_lifetime_value_subtracts_returns_and_counts_duplicate_profiles(spark):
    sales_df = _create_transactions_df(
        spark,
        {"sale_amount": 10.0, "is_return": None},
        {"sale_amount": 3.0, "is_return": True},
    )
    profile_rows = [("C1", "X"), ("C1", "X"), ("C1", None), ("C2", "X")]
    lifetime_value_df = analytics.customer_lifetime_value(
        sales_df, create_df(spark, "customer_profiles", profile_rows)
    )
    assert [tuple(row) for row in lifetime_value_df.collect()] == [
        ("C1", "X", 14.0),
        ("C1", None, 7.0),
    ]


def test_fact_date_filters_use_partition_pruning(spark, warehouse):
    sales = [fact_sale(f"T{day}", day) for day in (0, 1, 28, 29)]
    warehouse.replace(FACT, create_df(spark, "prior_facts", sales))
    fact_df = warehouse.read(FACT)
    february_df = star_reports.get_sales_for_month(fact_df, 2026, 2)
    assert row_multiset(february_df, "transaction_id") == {"T1": 1, "T28": 1}
    assert (
        star_reports.get_sales_for_month(fact_df, 2026, 2, preview_rows=1).count() == 1
    )
    for df in (february_df, star_reports.get_sales_for_day(fact_df, feb_date(1))):
        assert "PartitionFilters: [isnotnull(transaction_date" in get_physical_plan(df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(
        reports.top_products(spark, data_dir("sf0.001")), "formatted"
    )
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in plan
    assert "customer_id" not in plan and "TakeOrderedAndProject" in plan
    plan = get_physical_plan(
        facts.conform_sales(spark, data_dir("sf0.001")), "formatted"
    )
    assert "IsNotNull(customer_id)" in plan and "Exchange" not in plan


def test_customer_history_and_fact_plans_have_expected_shuffle_counts(spark):
    crm_df = read_table(spark, data_dir("sf0.001"), "crm_customers")
    assert (
        get_physical_plan(build_customer_versions(crm_df)).count("Exchange hash") == 2
    )
    versions_df = read_table(spark, data_dir("sf0.001"), "prior_customers")
    fact_df = fact_rows(facts.conform_sales(spark, data_dir("sf0.001")), versions_df)
    assert get_physical_plan(fact_df).count("Exchange hash") == 1


@pytest.mark.parametrize(
    "query",
    [
        reports.join_point_in_time,
        reports.customer_lifetime_value,
        dimensions.tier_transitions,
        quality.scd_interval_faults,
        ingestion.schema_drift,
    ],
)
def test_large_input_plans_avoid_broadcasts_cartesian_joins_and_python_udfs(
    crowded_spark, query
):
    plan = get_physical_plan(query(crowded_spark, data_dir("sf0.001")))
    assert not any(
        operator in plan for operator in ("Broadcast", "Cartesian", "Python")
    )
