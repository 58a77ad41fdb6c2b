"""Forecast each customer's net spend for the next period.

The baseline estimate is the customer's recent purchase rate times their average order value.
Backtesting the baseline at earlier cutoff dates measures its error for cohorts with similar
purchase frequency and recency. Each cohort's correction factor is a weighted median, which
minimises the absolute error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.money import sum_money
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import with_accurate_size

_HALF_LIFE_DAYS = 180
# Assumed customer tenure before the first purchase.
_LEAD_DAYS = 30
# Pseudo-count that shrinks a customer's average order value towards the global average.
_PRIOR_PURCHASES = 10
# Pseudo-count and prior ratio used to smooth each cohort's correction factor.
_PRIOR_CUSTOMERS, _PRIOR_RATIO = 3, 0.8
_COHORT_COLUMNS = ["pace", "silence"]


def forecast_customer_value(
    sales: DataFrame, first_day: date, days: int = 90, training_periods: int = 4
) -> DataFrame:
    """Predict spend for ``days`` days starting at ``first_day``, training only on earlier sales.

    ``sales`` must have ``customer_id``, ``sale_date`` and ``net``. Returns ``past_value``,
    ``predicted_value`` and ``actual_value`` to date for every customer with an earlier sale.
    Baseline estimates use all earlier sales; correction factors are fitted by backtesting over
    the last ``training_periods`` periods.
    """
    snapshots = materialize(
        _build_customer_snapshots(sales, first_day, days, training_periods)
    )
    estimates = _with_baseline_estimates(snapshots, days)
    corrections = with_accurate_size(
        _compute_correction_factors(estimates.filter("periods_ago > 0"))
    )
    return lookup_join(
        estimates.filter("periods_ago = 0"), corrections, _COHORT_COLUMNS
    ).selectExpr(
        "customer_id",
        "past_value",
        "actual_value",
        f"round(guess * coalesce(correction, {_PRIOR_RATIO}D), 2) AS predicted_value",
    )


def _build_customer_snapshots(
    sales: DataFrame, first_day: date, days: int, periods: int
) -> DataFrame:
    """Compute customer features and next-period spend as of ``first_day`` and each prior period."""
    sales_with_age = (
        sales.filter("customer_id IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {periods})) AS periods_ago")
        .selectExpr(
            "*", f"datediff(DATE'{first_day}', sale_date) - periods_ago * {days} AS age"
        )
        .filter(f"age > -{days}")
    )
    # Integer weights keep the sum deterministic regardless of row order.
    weight = f"bigint(1e6 * pow(0.5D, age / {_HALF_LIFE_DAYS}))"
    snapshots = sales_with_age.groupBy("customer_id", "periods_ago").agg(
        expr("count_if(age > 0) AS purchases"),
        expr(f"sum(IF(age > 0, {weight}, 0)) / 1e6 AS recent_purchases"),
        expr("min(IF(age > 0, age, NULL)) AS days_silent"),
        expr(f"max(age) + {_LEAD_DAYS} AS days_known"),
        sum_money("IF(age > 0, net, 0)").alias("past_value"),
        sum_money("IF(age > 0, 0, net)").alias("actual_value"),
    )
    return snapshots.filter("purchases > 0")


def _with_baseline_estimates(snapshots: DataFrame, days: int) -> DataFrame:
    """Add the baseline estimate (``guess``) and assign each snapshot to one of 25 cohorts."""
    current = snapshots.filter("periods_ago = 0")
    avg_order_value = (
        current.agg(sum_money("past_value") / F.sum("purchases")).first()[0] or 0.0
    )
    prior_value = _PRIOR_PURCHASES * avg_order_value
    order_value = f"(past_value + {prior_value!r}D) / (purchases + {_PRIOR_PURCHASES})"
    weighted_days = (
        f"(1 - pow(0.5D, days_known / {_HALF_LIFE_DAYS})) * {_HALF_LIFE_DAYS} / ln(2)"
    )
    expected_purchases = f"({days} * recent_purchases / ({weighted_days}))"
    missed_purchases = "days_silent * purchases / (days_known - days_silent)"
    return snapshots.selectExpr(
        "*",
        f"greatest({expected_purchases} * {order_value}, 0) AS guess",
        f"least(floor(log2(greatest({expected_purchases}, 0.5))), 3) AS pace",
        f"least(floor(log2(1 + {missed_purchases})), 4) AS silence",
    )


def _compute_correction_factors(backtest: DataFrame) -> DataFrame:
    """Compute each cohort's median ratio of actual to estimated spend, weighted by the estimate.

    The median comes from a histogram of at most 301 bins, so no task has to sort a whole cohort.
    """
    ratio = "rint(100 * least(greatest(actual_value / guess, 0), 3)) / 100 AS ratio"
    histogram = (
        backtest.filter("guess >= 0.01")
        .groupBy(*_COHORT_COLUMNS, expr(ratio))
        .agg(expr("sum(rint(100 * guess)) AS weight"), expr("count(*) AS customers"))
    )
    by_cohort = f"PARTITION BY {', '.join(_COHORT_COLUMNS)}"
    is_upper_half = f"2 * sum(weight) OVER ({by_cohort} ORDER BY ratio) >= sum(weight) OVER ({by_cohort})"
    median = "min(IF(is_upper, ratio, NULL))"
    prior = _PRIOR_CUSTOMERS * _PRIOR_RATIO
    smoothed_median = f"({median} * sum(customers) + {prior}D) / (sum(customers) + {_PRIOR_CUSTOMERS})"
    flagged_bins = histogram.selectExpr("*", f"{is_upper_half} AS is_upper")
    return flagged_bins.groupBy(*_COHORT_COLUMNS).agg(
        expr(f"{smoothed_median} AS correction")
    )
