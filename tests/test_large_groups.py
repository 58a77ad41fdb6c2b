"""Test that skew-aware operators match brute-force results and distribute work across tasks."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from tests.support import at, row_multiset, create_df, get_physical_plan
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.intervals import join_valid_versions
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.skew import (
    BLOOM_FILTER_WORDS_CONF,
    find_hot_key_hashes,
    maybe_apply_bloom_filter,
    lookup_join,
)
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.sizes import repartition_small_input


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(crowded_spark, how):
    keys = [1] * 40 + [None] * 30 + [2] * 20 + list(range(3, 12))
    df = create_df(crowded_spark, "k bigint, v bigint", [(k, 0) for k in keys])
    lookup_df = create_df(
        crowded_spark, "k bigint, w string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    lookup_df = lookup_df.withColumn("k", col("k").cast("int"))
    assert len(find_hot_key_hashes(df, ["k"])) == 3
    assert row_multiset(lookup_join(df, lookup_df, ["k"], how)) == row_multiset(
        df.join(lookup_df, "k", how)
    )


def test_lookup_join_distributes_hot_key_across_tasks(crowded_spark):
    session = crowded_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    df = session.range(0, 600_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k"
    )
    key_counts_df = df.groupBy("k").count()
    joined_df = lookup_join(df, key_counts_df, ["k"])
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(count("count"))
    assert max(row[1] for row in partition_counts_df.collect()) < 100_000


def test_lookup_join_broadcasts_lookup_even_when_left_side_is_smaller(spark):
    df = spark.range(0, 10, numPartitions=3)
    lookup_df = spark.range(0, 1000, numPartitions=1)
    assert lookup_join(df, lookup_df, ["id"], "inner").rdd.getNumPartitions() == 3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(crowded_spark):
    large_df = crowded_spark.range(500_000).selectExpr("nullif(id, 0) AS k")
    small_df = crowded_spark.range(0, 500_000, 25).selectExpr("nullif(id, 0) AS k")
    filtered_df = maybe_apply_bloom_filter(large_df, small_df, ["k"])
    assert small_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 21_000
    assert (
        lookup_join(
            large_df, small_df.selectExpr("int(k) AS k"), ["k"], "left_semi"
        ).count()
        == 19_999
    )


def test_bloom_filter_is_applied_only_when_large_enough_to_avoid_saturation(spark):
    session = spark.newSession()
    large_df = session.range(100_000)
    small_df = session.range(0, 100_000, 20)
    session.conf.set(BLOOM_FILTER_WORDS_CONF, 100)
    assert maybe_apply_bloom_filter(large_df, small_df, ["id"]) is large_df
    session.conf.set(BLOOM_FILTER_WORDS_CONF, 1000)
    filtered_df = maybe_apply_bloom_filter(large_df, small_df, ["id"])
    assert small_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 8000


def test_repartition_skips_tiny_and_large_inputs(spark):
    sizes = (100, 1_000_000, 1_000_000_000)
    plans = [
        get_physical_plan(
            repartition_small_input(spark.range(0, size, numPartitions=1))
        )
        for size in sizes
    ]
    assert ["Exchange" in plan for plan in plans] == [False, True, False]


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS k", "id AS v")
    pre_shuffle_plan = get_physical_plan(latest_per_key(df, ["k"], ["v"])).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_timeline_matches_sorted_scan(any_spark):
    rng = Random(2)
    key_times = {("hot", at(1, seconds=rng.randrange(900))) for _ in range(200)}
    key_times |= {(f"k{n % 20}", at(n)) for n in range(50)}
    rows = [(key, time, rng.randrange(500)) for key, time in sorted(key_times)]
    df = create_df(any_spark, "k string, t timestamp, v bigint", rows)
    timeline = Timeline("k", "t", df)

    def split_values_at(key, time):
        key_rows = [(t, v) for k, t, v in rows if k == key]
        return [v for t, v in key_rows if t < time], [
            v for t, v in key_rows if t > time
        ]

    def build_expected(window_fn):
        return Counter(
            (key, time, value, window_fn(*split_values_at(key, time)))
            for key, time, value in rows
        )

    assert row_multiset(timeline.with_previous(df, "x", "v")) == build_expected(
        lambda before, after: [None, *before][-1]
    )
    assert row_multiset(timeline.with_next(df, "x", "v")) == build_expected(
        lambda before, after: [*after, None][0]
    )
    expected_max = build_expected(lambda before, after: max(before, default=None))
    assert row_multiset(timeline.with_earlier_max(df, "x", "v")) == expected_max
    expected_ranks = build_expected(lambda before, after: len(before) + 1)
    assert (
        row_multiset(timeline.with_rank(df.union(df), "x"))
        == expected_ranks + expected_ranks
    )


def test_timeline_distributes_hot_key_burst_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    df = session.range(1_000_000).selectExpr(
        "'hot' AS k", "timestamp_micros(10 * id) AS t", "id"
    )
    lagged_df = Timeline("k", "t", df).with_previous(df, "before", "id")
    partition_counts_df = lagged_df.groupBy(spark_partition_id()).agg(
        count_if(expr("before = id - 1"))
    )
    counts = [row[1] for row in partition_counts_df.collect()]
    assert sum(counts) == 999_999 and max(counts) < 150_000


@pytest.mark.parametrize("best_by", [(), ("valid_from", "sk")])
def test_point_in_time_join_matches_nested_loop_join(any_spark, best_by):
    rng = Random(3)
    timestamps = [
        at(1, microseconds=sign * 7**power) for power in range(19) for sign in (-1, 1)
    ]
    timestamps += [
        at(1),
        datetime(2, 1, 1, tzinfo=UTC),
        datetime(9999, 1, 1, tzinfo=UTC),
    ]
    versions = [
        (key, sk, rng.choice(timestamps), rng.choice([None, *timestamps]))
        for sk, key in enumerate(["hot"] * 60 + ["a", "a", "b", None])
    ]
    versions += [
        *versions[:5],
        *((key, -sk, *interval) for key, sk, *interval in versions[5:10]),
    ]
    events = [
        (key, time)
        for key in ("hot", "hot", "a", "c", None)
        for time in (*timestamps, None)
    ]
    expected = Counter()
    for key, time in events:
        valid_versions = [
            (start, sk)
            for version_key, sk, start, end in versions
            if key
            and time
            and version_key == key
            and start <= time
            and (end is None or time < end)
        ]
        matches = sorted(valid_versions)[-1:] if best_by else valid_versions
        expected.update((key, time, sk) for _, sk in matches or [(None, None)])

    joined_df = join_valid_versions(
        create_df(any_spark, "k string, t timestamp", events),
        create_df(
            any_spark,
            "k string, sk bigint, valid_from timestamp, valid_to timestamp",
            versions,
        ),
        "k",
        "t",
        best_by=best_by,
    )
    assert row_multiset(joined_df, "k", "t", "sk") == expected


def test_point_in_time_join_avoids_row_explosion_on_overlapping_versions(spark):
    # Pairing every event with every open-ended version would produce a billion rows.
    versions_df = spark.range(5_000).selectExpr(
        "'hot' AS k",
        "id AS sk",
        "timestamp_seconds(id * 40) AS valid_from",
        "timestamp(NULL) AS valid_to",
    )
    events_df = spark.range(200_000).selectExpr(
        "'hot' AS k", "id", "timestamp_seconds(id) AS t"
    )
    joined_df = join_valid_versions(
        events_df, versions_df, "k", "t", best_by=["valid_from"]
    )
    total_count, correct_count = joined_df.selectExpr(
        "count(*)", "count_if(sk = id div 40)"
    ).first()
    assert total_count == correct_count == 200_000


def test_connected_components_match_brute_force(any_spark):
    rng = Random(4)
    chain = rng.sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((299, n) for n in range(200, 260)), (7, 7)]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(30)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        row_multiset(
            find_connected_components(create_df(any_spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_latest_per_key_picks_highest_code_point_with_nulls_last(spark):
    rows = [
        (None, None),
        (None, "\uff5e"),
        (None, "\U0001f600"),
        ("k", None),
        ("k", None),
    ]
    latest_df = latest_per_key(
        create_df(spark, "k string, v string", rows), ["k"], ["v"]
    )
    assert row_multiset(latest_df) == {(None, "\U0001f600"): 1, ("k", None): 1}
