"""Star schema integrity checks: violation counts and the offending rows.

Each ``count_*`` function returns one row with ``records_total`` and ``violations``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.skew import lookup_join
from tillhouse.operators.timeline import Timeline


def count_repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Count duplicate keys. Each key counts once, regardless of how many rows share it."""
    key_counts = rows.groupBy(key).count()
    return key_counts.selectExpr(
        "coalesce(sum(count), 0) AS records_total", "count_if(count > 1) AS violations"
    )


def count_orphans(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Count the rows whose ``key`` is null or not in ``parents``."""
    return count_orphans_and_violations(rows, parents, key, {})


def count_faulty(rows: DataFrame, fault: str) -> DataFrame:
    """Count the rows for which the SQL condition ``fault`` is true."""
    return rows.selectExpr(
        "count(*) AS records_total", f"count_if({fault}) AS violations"
    )


def count_orphans_and_violations(
    rows: DataFrame, parents: DataFrame, key: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Count orphan rows and, in the same pass, add a count column per named SQL condition."""
    violation_counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    key_counts = rows.groupBy(key).agg(expr("count(*) AS count"), *violation_counts)
    parent_keys = parents.select(key).distinct().selectExpr(key, "true AS is_known")
    return key_counts.join(parent_keys, key, "left").selectExpr(
        "coalesce(sum(count), 0) AS records_total",
        "coalesce(sum(IF(is_known, 0, count)), 0) AS violations",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in conditions),
    )


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return rows.groupBy(key).agg(expr("count(*) AS row_count")).filter("row_count > 1")


def find_orphans(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``parents``."""
    return lookup_join(rows, parents.select(key).distinct(), [key], "left_anti")


def find_interval_violations(dimension: DataFrame) -> DataFrame:
    """Return customers whose history would drop or duplicate sales in a point-in-time join.

    Overlap detection uses a sweep line to avoid a self-join. An interval overlaps another if they
    share a start, an earlier one ends after it starts, or the next one starts before it ends.
    """
    end_micros = f"coalesce(unix_micros(valid_to), {2**63 - 1})"
    intervals_by_start = (
        dimension.filter("valid_to IS NULL OR valid_from < valid_to")
        .groupBy("customer_id", "valid_from")
        .agg(expr("count(*) AS copies"), expr(f"max({end_micros}) AS reach"))
    )
    timeline = Timeline("customer_id", "valid_from", dimension)
    with_neighbor_bounds = timeline.with_next(
        timeline.with_earlier_max(intervals_by_start, "earlier_reach", "reach"),
        "next_start",
        "valid_from",
    )
    overlapping = with_neighbor_bounds.filter(
        "copies > 1 OR earlier_reach > unix_micros(valid_from) OR unix_micros(next_start) < reach"
    )
    overlap_counts = overlapping.groupBy("customer_id").agg(
        expr("sum(copies) AS overlapping")
    )
    customer_counts = dimension.groupBy("customer_id").agg(
        expr("count_if(valid_to < valid_from) AS reversed_rows"),
        expr("count_if(is_current != (valid_to IS NULL)) AS wrong_flag_rows"),
        expr("count_if(is_current) AS current_rows"),
    )
    violation_counts = customer_counts.join(
        overlap_counts, "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "reversed_rows",
        "coalesce(overlapping, 0) AS overlapping_rows",
        "wrong_flag_rows",
        "current_rows",
    )
    return violation_counts.filter(
        "reversed_rows + overlapping_rows + wrong_flag_rows > 0 OR current_rows != 1"
    )
