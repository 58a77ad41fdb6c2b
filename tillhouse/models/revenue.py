"""Forecast daily revenue from a baseline level and day-of-week and month seasonal factors."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.money import sum_money

# Before the trailing year, longer gaps are attributed to mistyped dates and are not zero-filled.
_MAX_CLOSURE_DAYS = 92
# One year in whole weeks, so neither weekly nor annual seasonality biases the level.
_LEVEL_DAYS = 364
# Pseudo-counts of average days, which shrink factors with little history towards 1.
_PRIOR_DAYS = {"dayofweek": 2, "month": 15}


def forecast_daily_revenue(
    sales: DataFrame, first_day: date, days: int = 90, half_life_days: float = 1461
) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day``, training only on earlier sales.

    Seasonal factors are fitted on all earlier sales, with weights that halve every
    ``half_life_days``. ``sales`` must have ``sale_date`` and ``net``. Returns ``forecast_revenue``
    alongside ``actual_revenue`` to date. The window functions process only one row per day.
    """
    start, end = (
        f"DATE'{day}'" for day in (first_day, first_day + timedelta(days - 1))
    )
    end_date_row = sales.sparkSession.range(1).selectExpr(
        f"{end} AS sale_date", "0D AS net"
    )
    daily_revenue = (
        sales.filter(f"sale_date <= {end}")
        .select("sale_date", "net")
        .unionByName(end_date_row)
        .groupBy("sale_date")
        .agg(sum_money("net").alias("revenue"))
    )
    # Fill date gaps by expanding each row to cover the days without sales just before it.
    prev_date = "lag(sale_date) OVER (ORDER BY sale_date)"
    gap_start = f"""CASE WHEN {prev_date} IS NULL THEN least(sale_date, {start})
        WHEN datediff(sale_date, {prev_date}) <= {_MAX_CLOSURE_DAYS} THEN {prev_date} + 1
        ELSE greatest({prev_date} + 1, least(sale_date, {start} - {_LEVEL_DAYS})) END"""
    weight = f"pow(0.5D, datediff({start}, day) / {half_life_days})"
    calendar = (
        daily_revenue.selectExpr("*", f"{gap_start} AS gap_start")
        .selectExpr("*", "explode(sequence(gap_start, sale_date)) AS day")
        .selectExpr("day", "IF(day = sale_date, revenue, 0) AS actual")
        .selectExpr("*", f"IF(day < {start}, actual, NULL) AS past")
        .selectExpr("*", f"IF(day < {start}, {weight}, 0) AS weight")
    )
    level = f"avg(IF(day >= {start} - {_LEVEL_DAYS}, past, NULL)) OVER ()"
    factors = " * ".join(
        _seasonal_factor_sql(part, prior) for part, prior in _PRIOR_DAYS.items()
    )
    fitted = calendar.selectExpr(
        "day AS sale_date",
        "actual AS actual_revenue",
        f"round(coalesce({level}, 0) * {factors}, 2) AS forecast_revenue",
    )
    return fitted.filter(f"sale_date >= {start}").orderBy("sale_date")


def _seasonal_factor_sql(date_part: str, prior_days: int) -> str:
    """Build SQL for the smoothed ratio of mean revenue per ``date_part`` to the overall mean."""
    window = f"OVER (PARTITION BY {date_part}(day))"
    mean = "try_divide(sum(weight * past) OVER (), sum(weight) OVER ())"
    numerator = f"coalesce(sum(weight * past) {window}, 0) / {mean} + {prior_days}"
    return f"IF({mean} > 0, ({numerator}) / (sum(weight) {window} + {prior_days}), 1)"
