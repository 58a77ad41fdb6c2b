"""Customer segmentation using k-means on recency, frequency and net spend (RFM)."""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, avg, lit, log, struct

from tillhouse.functions.money import sum_money
from tillhouse.sources.scratch import materialize

_MEASURES = ("recency_days", "frequency", "net_value")
_FEATURE_COLUMNS = tuple(f"{measure}_score" for measure in _MEASURES)
# Convergence tolerance and iteration limit. K-means has converged when every centroid moves less
# than this fraction of the minimum distance between centroids.
_SETTLED, _MOST_PASSES = 0.02, 100

Point = tuple[float, ...]


def segment_customers(
    sales: DataFrame, as_of: date, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM measures before ``as_of`` and ``segment`` (0 is lowest spend).

    ``sales`` must have ``customer_id``, ``sale_date`` and ``net``. Each k-means iteration is one
    aggregation over all customers. Initial centroids are sampled by hashing customer ids, so the
    result does not depend on partitioning. If there are fewer distinct points than segments, each
    point gets its own segment.
    """
    customers = materialize(
        sales.filter(f"customer_id IS NOT NULL AND sale_date < DATE'{as_of}'")
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff(DATE'{as_of}', max(sale_date)) AS recency_days"),
            F.expr("count(*) AS frequency"),
            sum_money("net").alias("net_value"),
        )
    )
    features = _standardise_measures(customers)
    centroids = _refine_centroids(features, _init_centroids(features, segments, seed))
    segment = (
        _nearest_centroid(sorted(centroids, key=lambda centroid: centroid[::-1]))
        if centroids
        else lit(0)
    )
    return features.select(*customers.columns, segment.alias("segment"))


def _standardise_measures(customers: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed measure."""
    log_exprs = [f"log1p(greatest({measure}, 0))" for measure in _MEASURES]
    stats = customers.selectExpr(
        *(
            f"array(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
            for expr in log_exprs
        )
    ).first()
    return customers.selectExpr(
        "*",
        *(
            (
                f"({expr} - {mean!r}D) / {stddev!r}D AS {column}"
                if stddev
                else f"0D AS {column}"
            )
            for column, expr, (mean, stddev) in zip(_FEATURE_COLUMNS, log_exprs, stats)
        ),
    )


def _init_centroids(features: DataFrame, segments: int, seed: int) -> list[Point]:
    """Sample distinct points, weighted by squared distance to the nearest centroid (k-means++)."""
    centroids: list[Point] = []
    for i in range(segments):
        weight = array_min(_squared_distances(centroids)) if centroids else lit(1.0)
        uniform = F.expr(
            f"(pmod(xxhash64(customer_id, {seed}, {i}), {2**40}) + 0.5D) / {2**40}"
        )
        sampling_key = -log(uniform) / weight
        sampled = (
            features.filter(weight > 0)
            .agg(F.min(struct(sampling_key, *_FEATURE_COLUMNS)))
            .first()[0]
        )
        if sampled is None:
            break
        centroids.append(tuple(sampled[1:]))
    return centroids


def _refine_centroids(features: DataFrame, centroids: list[Point]) -> list[Point]:
    """Run Lloyd's algorithm, stopping before any update that would leave a cluster empty."""
    candidates = centroids
    for _ in range(_MOST_PASSES if centroids else 0):
        clusters = features.groupBy(_nearest_centroid(candidates))
        means = [
            row[1:]
            for row in sorted(
                clusters.agg(*(avg(c) for c in _FEATURE_COLUMNS)).collect()
            )
        ]
        if len(means) < len(centroids):
            break
        centroids = candidates
        candidates = [tuple(round(value, 6) for value in mean) for mean in means]
        min_distance = min(
            starmap(math.dist, combinations(centroids, 2)), default=math.inf
        )
        if max(map(math.dist, centroids, candidates)) < _SETTLED * min_distance:
            break
    return centroids


def _squared_distances(centroids: list[Point]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({column} - ({value!r}D), 2)"
            for column, value in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
