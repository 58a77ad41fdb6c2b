"""Test that sketches meet their error bounds and models beat their baselines on held-out days."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.awkward_data import generate_edge_case_inputs
from tests.support import (
    assert_same_rows,
    data_dir,
    create_df,
    records,
    run_sql,
    write_inputs,
)
from tillhouse.models.customer_value import forecast_customer_value
from tillhouse.models.revenue import forecast_daily_revenue
from tillhouse.models.segments import segment_customers
from tillhouse.operators.analytics import compute_net_sales
from tillhouse.operators.sketches import estimate_frequent_products
from tillhouse.queries import estimates
from tillhouse.queries.cleansing_sql import CLEAN_POS
from tillhouse.queries.reports_sql import NET_SALES
from tillhouse.queries.shared_sql import money_sum
from tillhouse.sources.datasets import read_table


@pytest.fixture(scope="module", params=["sf0.1", "awkward", "empty"])
def folder(request, tmp_path_factory):
    if request.param.startswith("sf"):
        return data_dir(request.param)
    rows_by_table = (
        generate_edge_case_inputs(seed=3) if request.param == "awkward" else {}
    )
    return write_inputs(tmp_path_factory.mktemp("inputs"), **rows_by_table)


def test_approx_distinct_buyers_is_close_to_exact_counts(spark, folder):
    exact = run_sql(
        folder,
        """SELECT grain, period_start, count(DISTINCT customer_id) AS buyers FROM (
            SELECT customer_id, unnest(['day', 'month', 'all']) AS grain,
                unnest([sale_date, date_trunc('month', sale_date)::DATE, NULL]) AS period_start
            FROM sale_transactions
            WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND is_return IS NOT TRUE)
        GROUP BY ALL""",
    )
    actual, expected = (
        {(row["grain"], row["period_start"]): row["buyers"] for row in records(result)}
        for result in (estimates.approx_distinct_buyers(spark, folder), exact)
    )
    assert actual == pytest.approx(expected, rel=0.03)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact = run_sql(
        folder,
        """SELECT store_id,
            list_sort(list((epoch_us(ingestion_timestamp) - epoch_us(event_timestamp)) / 1e6)) d
        FROM pos_events WHERE event_timestamp IS NOT NULL GROUP BY ALL""",
    )
    delays = {row["store_id"]: row["d"] for row in records(exact)}
    result = records(estimates.approx_load_delay_percentiles(spark, folder))
    assert {r["store_id"]: r["row_count"] for r in result} == {
        s: len(d) for s, d in delays.items()
    }
    for row in result:
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) * row["row_count"] / 100), 1)
            max_rank = math.ceil((percentile + 0.5) * row["row_count"] / 100)
            assert (
                row[f"p{percentile}_seconds"]
                in delays[row["store_id"]][min_rank - 1 : max_rank]
            )


def test_product_sketch_includes_all_frequent_products_and_excludes_rare_ones(
    spark, folder
):
    exact = run_sql(
        folder, f"SELECT product_id, count(*) AS n FROM ({CLEAN_POS}) GROUP BY ALL"
    )
    counts = {
        r["product_id"]: r["n"] for r in records(exact) if r["product_id"] is not None
    }
    total = sum(counts.values())
    result = records(estimates.approx_frequent_products(spark, folder))
    frequent_products = {
        product for product, count in counts.items() if count >= total / 1000
    }
    assert {row["product_id"] for row in result} >= frequent_products
    for row in result:
        assert row["total_rows"] == total and counts[row["product_id"]] >= total / 2000
        assert abs(row["estimated_rows"] - counts[row["product_id"]]) <= max(
            1, total / 10_000
        )


def test_frequent_products_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 1000 = 1 THEN 'edge' WHEN id % 4 = 0 THEN 'hot' ELSE string(id) END"
    sales = spark.range(0, 400_000, numPartitions=3).selectExpr(
        f"{product_expr} AS product_id"
    )
    actual = {
        row.product_id: row.estimated_rows
        for row in estimate_frequent_products(sales).collect()
    }
    assert actual == pytest.approx({"hot": 100_000, "edge": 400}, abs=40)


def test_revenue_forecast_beats_prior_year_mean_baseline(spark, folder):
    daily = run_sql(
        folder,
        f"SELECT sale_date, {money_sum('net')} AS r FROM {NET_SALES} GROUP BY ALL",
    )
    revenue = {row["sale_date"]: row["r"] for row in records(daily)}
    result = records(estimates.daily_revenue_forecast(spark, folder))
    days = [date(2025, 1, 1) + timedelta(n) for n in range(90)]
    actual = np.array([revenue.get(day, 0.0) for day in days])
    assert [(row["sale_date"], row["actual_revenue"]) for row in result] == list(
        zip(days, actual)
    )
    forecast = np.array([row["forecast_revenue"] for row in result])
    assert np.isfinite(forecast).all()
    if len(revenue) > 700:
        baseline = (
            sum(amount for day, amount in revenue.items() if day.year == 2024) / 366
        )
        assert np.linalg.norm(forecast - actual) < 0.75 * np.linalg.norm(
            baseline - actual
        )


def test_revenue_forecast_learns_sunday_closures(spark):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(731)]
    open_day_rows = [(day, 100.0) for day in days if day.weekday() < 6]
    sales = create_df(spark, "sale_date date, net double", open_day_rows)
    for row in forecast_daily_revenue(sales, date(2025, 1, 1), days=7).collect():
        expected = 100 if row.sale_date.weekday() < 6 else 0
        assert row.forecast_revenue == pytest.approx(expected, abs=3)


def test_customer_value_forecast_beats_median_baseline(spark, folder):
    result = estimates.customer_value_forecast(spark, folder).toArrow()
    expected_sql = f"""SELECT customer_id, {money_sum("if(year(sale_date) < 2025, net, 0)")} AS past_value,
            {money_sum("if(sale_date BETWEEN '2025-01-01' AND '2025-03-31', net, 0)")} AS actual_value
        FROM {NET_SALES} WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING year(min(sale_date)) < 2025"""
    assert_same_rows(
        result.drop_columns("predicted_value"), run_sql(folder, expected_sql)
    )
    actual = result["actual_value"].to_numpy()
    predicted = result["predicted_value"].to_numpy()
    assert np.isfinite(predicted).all()
    if len(actual) >= 2000:
        assert (
            np.abs(predicted - actual).mean()
            < 0.7 * np.abs(np.median(actual) - actual).mean()
        )


def test_customer_segments_form_compact_clusters(spark, folder):
    result = estimates.customer_segments(spark, folder).toArrow()
    expected_sql = f"""SELECT customer_id, (DATE '2025-04-01' - max(sale_date))::INT AS recency_days,
            count(*) AS frequency, {money_sum("net")} AS net_value
        FROM {NET_SALES} WHERE customer_id IS NOT NULL AND sale_date < '2025-04-01' GROUP BY ALL"""
    assert_same_rows(result.drop_columns("segment"), run_sql(folder, expected_sql))
    labels = result["segment"].to_numpy()
    assert set(labels) <= {0, 1, 2, 3}
    if len(labels) >= 100:
        features = np.log1p(np.column_stack(result.columns[1:4]).clip(min=0))
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() > 0.97
        assert ((features - centroids[labels]) ** 2).sum() < 0.4 * (features**2).sum()
        assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize(
    ("model", "hindsight"),
    [
        (forecast_daily_revenue, ["actual_revenue"]),
        (forecast_customer_value, ["actual_value"]),
        (segment_customers, []),
    ],
)
def test_models_are_independent_of_future_sales_and_partitioning(
    spark, model, hindsight
):
    sales = compute_net_sales(
        read_table(spark, data_dir("sf0.01"), "sale_transactions")
    )
    past_sales = sales.filter("sale_date < '2025-01-01'").repartition(3)
    assert_same_rows(
        *(model(df, date(2025, 1, 1)).drop(*hindsight) for df in (sales, past_sales))
    )


def test_revenue_forecast_trains_on_older_years_but_ignores_outlier_dates(spark):
    def forecast(extra_rows):
        recent_rows = [(date(2024, 1, 1) + timedelta(n), 100.0) for n in range(366)]
        sales = create_df(
            spark, "sale_date date, net double", [*recent_rows, *extra_rows]
        )
        return (
            forecast_daily_revenue(sales, date(2025, 1, 1), days=1)
            .first()
            .forecast_revenue
        )

    days = [date(2019, 1, 1) + timedelta(n) for n in range(365)]
    assert forecast((day, 400.0 if day.month == 1 else 100.0) for day in days) > 130
    assert forecast([(date(202, 5, 5), 100.0), (date(2019, 7, 7), 100.0)]) == 100


@pytest.mark.parametrize(
    "spending",
    [[5.0], [5.0, 5.0, 7.0], [*(100 + n / 100 for n in range(200)), 1_000_000.0]],
)
def test_few_or_near_identical_customers_get_as_many_segments_as_possible(
    spark, spending
):
    rows = [(f"C{n}", date(2025, 1, 1), net) for n, net in enumerate(spending)]
    sales = create_df(spark, "customer_id string, sale_date date, net double", rows)
    result = segment_customers(sales, date(2025, 4, 1)).orderBy("net_value").collect()
    segments = [row.segment for row in result]
    assert segments == sorted(segments) and set(segments) == set(
        range(min(4, len(set(spending))))
    )
