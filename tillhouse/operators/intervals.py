"""Point-in-time joins that match events by key to the versions valid at event time.

Validity intervals are half-open, ``[valid_from, valid_to)``; a null ``valid_to`` is open-ended.

Comparing each event with all versions of its key is the fastest plan for short histories, but
is quadratic for a hot key with many events and versions. For those keys, intervals are split
into aligned cells (time buckets) of increasing width. Each event time probes one cell per
width, so the cost scales with the input and output sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import get_shuffle_partition_count

# Session config: maximum versions per key before switching to the cell-based join.
SHORT_HISTORY_LIMIT_CONF = "spark.tillhouse.shortHistory"

_DEFAULT_SHORT_HISTORY_LIMIT = 128
# Cell widths start at 2**20 microseconds (about a second) and grow 32x per level.
_CELL_BITS = range(20, 60, 5)
# Sentinel for open-ended intervals: later than any Python datetime or SQL timestamp literal.
_MAX_TIME_MICROS = 2**58


def join_valid_versions(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    *,
    best_by: Sequence[str] = (),
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``events`` on ``key`` to the versions valid at ``time_column``.

    Overlapping versions produce multiple rows per event unless ``best_by`` is set, which keeps
    the version with the highest values in those columns. The DataFrames must not share column
    names other than ``key``. If ``events`` is expensive to compute, pass a cheaper superset as
    ``drawn_from``.
    """
    join_keys = [key]
    key_source = (events if drawn_from is None else drawn_from).select(key, time_column)
    history_limit = int(
        events.sparkSession.conf.get(
            SHORT_HISTORY_LIMIT_CONF, str(_DEFAULT_SHORT_HISTORY_LIMIT)
        )
    )
    hot_keys = versions.groupBy(key).count().filter(f"count > {history_limit}")
    if not hot_keys.isEmpty():
        # Long histories are resolved once per event time, which becomes part of the join key.
        hot_keys = materialize(hot_keys.selectExpr(key, "true AS _long"))
        event_micros = expr(f"IF(_long, unix_micros({time_column}), 0)")
        events = lookup_join(
            events, hot_keys, join_keys, key_source=key_source
        ).withColumn("_micros", event_micros)
        key_source = lookup_join(key_source, hot_keys, join_keys).withColumn(
            "_micros", event_micros
        )
        flagged_versions = lookup_join(versions, hot_keys, join_keys)
        event_times = (
            key_source.filter("_long AND _micros IS NOT NULL")
            .select(key, "_micros")
            .distinct()
        )
        resolved_versions = _find_versions_at(
            event_times, flagged_versions.filter("_long").drop("_long"), key, best_by
        )
        short_histories = (
            flagged_versions.filter("_long IS NULL")
            .drop("_long")
            .selectExpr("*", "0L AS _micros")
        )
        versions = short_histories.unionByName(resolved_versions)
        join_keys = [key, "_micros"]

    if best_by:
        versions = _resolve_overlaps(versions, join_keys, best_by)
    join_condition = is_valid_at_sql(time_column, "_best_" if best_by else "")
    joined = lookup_join(
        events, versions, join_keys, condition=join_condition, key_source=key_source
    )
    return joined.drop("_long", "_micros", "_best_valid_from", "_best_valid_to")


def is_valid_at_sql(timestamp: str, prefix: str = "") -> str:
    """Build a SQL predicate for validity at ``timestamp``, with an optional column ``prefix``."""
    start = f"{prefix}valid_from"
    end = f"{prefix}valid_to"
    return f"{start} <= {timestamp} AND ({end} IS NULL OR {timestamp} < {end})"


def _resolve_overlaps(
    versions: DataFrame, keys: Sequence[str], best_by: Sequence[str]
) -> DataFrame:
    """Split each key's short history at interval boundaries, keeping the top version per segment.

    Segments run from ``_best_valid_from`` to ``_best_valid_to`` and are disjoint, so each event
    matches at most one.
    """
    other_columns = [name for name in versions.columns if name not in (*keys, *best_by)]
    sorted_versions = f"sort_array(collect_list(struct({', '.join([*best_by, *other_columns])})), false)"
    boundaries = (
        "sort_array(array_compact(array_union(_list.valid_from, _list.valid_to)))"
    )
    return (
        versions.groupBy(*keys)
        .agg(expr(f"{sorted_versions} AS _list"))
        .selectExpr("*", f"{boundaries} AS _cuts")
        .selectExpr("*", "posexplode(_cuts) AS (_place, _best_valid_from)")
        .selectExpr(
            *keys,
            "_best_valid_from",
            "get(_cuts, _place + 1) AS _best_valid_to",
            f"inline(slice(filter(_list, v -> {is_valid_at_sql('_best_valid_from', 'v.')}), 1, 1))",
        )
    )


def _find_versions_at(
    event_times: DataFrame, versions: DataFrame, key: str, best_by: Sequence[str]
) -> DataFrame:
    """Return the versions valid at each key's ``_micros``, or only the top one by ``best_by``.

    Identical intervals are deduplicated before the lookup.
    """
    interval_columns = [key, "valid_from", "valid_to"]
    if best_by:
        matches = _join_on_cells(
            event_times,
            latest_per_key(versions, interval_columns, best_by),
            key,
            best_by,
        )
        return latest_per_key(matches, [key, "_micros"], best_by)
    matches = _join_on_cells(
        event_times, versions.select(*interval_columns).distinct(), key
    )
    matches = matches.withColumnRenamed("valid_to", "_to")
    has_same_end = "valid_to <=> _to"
    return lookup_join(
        versions, matches, interval_columns[:2], "inner", condition=has_same_end
    ).drop("_to")


def _join_on_cells(
    event_times: DataFrame, versions: DataFrame, key: str, best_by: Sequence[str] = ()
) -> DataFrame:
    """Range-join event times to versions by cell; ``best_by`` keeps the top one per cell range."""
    cell_keys = [key, "_bits", "_cell"]
    # Repartition first: a key's versions tend to share a file, and each explodes to dozens of rows.
    version_cells = _split_into_cells(
        versions.repartition(get_shuffle_partition_count(versions))
    )
    if best_by:
        version_cells = latest_per_key(
            version_cells, [*cell_keys, "_start", "_end"], best_by
        )
    probes = (
        materialize(event_times)
        .selectExpr("*", f"explode(array{tuple(_CELL_BITS)}) AS _bits")
        .selectExpr("*", "shiftright(_micros, _bits) AS _cell")
    )
    is_in_range = "_start <= _micros AND _micros < _end"
    matches = lookup_join(
        probes, materialize(version_cells), cell_keys, "inner", condition=is_in_range
    )
    return matches.select(*versions.columns, "_micros")


def _split_into_cells(versions: DataFrame) -> DataFrame:
    """Split each interval into the fewest cells, clipping ``_start`` and ``_end`` to each cell."""
    min_bits = _CELL_BITS[0]
    max_bits = _CELL_BITS[-1]
    step = _CELL_BITS.step

    def floor_to_cell(micros: str, bits: str | int) -> str:
        return f"shiftright({micros}, {bits})"

    def ceil_to_cell(micros: str, bits: str | int) -> str:
        return f"-shiftright(-{micros}, {bits})"

    def cell_range_sql(start: str, stop: str) -> str:
        return f"IF({start} < {stop}, sequence({start}, {stop} - 1), array())"

    intervals = versions.selectExpr(
        "*",
        "unix_micros(valid_from) AS _from",
        f"coalesce(unix_micros(valid_to), {_MAX_TIME_MICROS}) AS _to",
    ).filter("_from < _to")
    interval_levels = intervals.selectExpr(
        "*",
        f"shiftleft({floor_to_cell('_from', min_bits)}, {min_bits}) AS _low",
        f"shiftleft({ceil_to_cell('_to', min_bits)}, {min_bits}) AS _high",
        f"explode(array{tuple(_CELL_BITS)}) AS _bits",
    )
    # Cells in [_gap_first, _gap_stop) are already covered by a coarser level.
    cell_ranges = interval_levels.selectExpr(
        "*",
        f"{ceil_to_cell('_low', '_bits')} AS _first",
        f"{floor_to_cell('_high', '_bits')} AS _stop",
        f"shiftleft({ceil_to_cell('_low', f'_bits + {step}')}, {step}) AS _gap_first",
        f"shiftleft({floor_to_cell('_high', f'_bits + {step}')}, {step}) AS _gap_stop",
    )
    level_cells = f"""IF(_bits < {max_bits} AND _gap_first < _gap_stop,
                       concat({cell_range_sql("_first", "_gap_first")}, {cell_range_sql("_gap_stop", "_stop")}),
                       {cell_range_sql("_first", "_stop")})"""
    return cell_ranges.selectExpr("*", f"explode({level_cells}) AS _cell").selectExpr(
        *versions.columns,
        "_bits",
        "_cell",
        "greatest(_from, shiftleft(_cell, _bits)) AS _start",
        "least(_to, shiftleft(_cell + 1, _bits)) AS _end",
    )
