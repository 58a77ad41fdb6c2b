"""Build and query the customer dimension (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lit,
    spark_partition_id,
    struct,
    trunc,
)

from tillhouse.functions.keys import UNKNOWN_KEY, version_surrogate_key
from tillhouse.functions.utc import to_utc_date
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.intervals import is_valid_at_sql, join_valid_versions
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.frames import conform_to_schema, create_literal_df
from tillhouse.sources.scratch import materialize
from tillhouse.tables import DIM_CUSTOMERS

UNKNOWN = "UNKNOWN"
# A change in any of these columns creates a new version.
TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "loyalty_status",
    "city",
    "country",
)
IS_KNOWN_CUSTOMER = f"(customer_sk != {UNKNOWN_KEY} OR customer_id != '{UNKNOWN}')"

_TRACKED_VALUES = f"struct({', '.join(TRACKED_COLUMNS)})"
_HAS_REQUIRED_FIELDS = "customer_id IS NOT NULL AND updated_at IS NOT NULL"
_SNAPSHOT_ORDER_COLUMNS = ("ingestion_timestamp", *TRACKED_COLUMNS)


def find_invalid_exports(exports: DataFrame) -> DataFrame:
    """Return export rows with a null ``customer_id`` or ``updated_at``."""
    return exports.filter(f"NOT ({_HAS_REQUIRED_FIELDS})")


def deduplicate_snapshots(exports: DataFrame) -> DataFrame:
    """Keep the last ingested row per customer and ``updated_at``; tracked values break ties."""
    return latest_per_key(
        _filter_valid_exports(exports),
        ["customer_id", "updated_at"],
        _SNAPSHOT_ORDER_COLUMNS,
    )


def build_customer_versions(exports: DataFrame) -> DataFrame:
    """Build the full history in one pass, with one version per change in tracked values."""
    timeline = Timeline("customer_id", "updated_at", exports)
    return _build_scd2_rows(
        timeline, _filter_changed_snapshots(timeline, deduplicate_snapshots(exports))
    )


def build_customer_dimension(exports: DataFrame) -> DataFrame:
    """Return the output of ``build_customer_versions`` plus the unknown customer row."""
    return build_customer_versions(exports).unionByName(
        unknown_customer(exports.sparkSession)
    )


def unknown_customer(spark: SparkSession) -> DataFrame:
    """Build the unknown member row, which gives unmatched sales a valid foreign key."""
    row = {
        "customer_sk": UNKNOWN_KEY,
        "customer_id": UNKNOWN,
        "valid_from": "1970-01-01T00:00:00Z",
        "is_current": True,
    }
    schema = {name: DIM_CUSTOMERS.columns[name] for name in row}
    return conform_to_schema(
        create_literal_df(spark, [list(row.values())], schema), DIM_CUSTOMERS.columns
    )


def exclude_unknown_customer(dimension: DataFrame) -> DataFrame:
    """Return the dimension without the unknown customer row."""
    return dimension.filter(IS_KNOWN_CUSTOMER)


def find_changed_customers(exports: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each customer's latest snapshot if it is ``NEW`` to the dimension or ``CHANGED``."""
    latest_snapshots = latest_per_key(
        _filter_valid_exports(exports),
        ["customer_id"],
        ["updated_at", *_SNAPSHOT_ORDER_COLUMNS],
    )
    current_values = _get_current_values(dimension)
    existing_ids = (
        current_values.select("customer_id")
        .distinct()
        .selectExpr("*", "true AS _is_stored")
    )
    return (
        latest_snapshots.withColumn("_values", expr(_TRACKED_VALUES))
        .join(current_values, ["customer_id", "_values"], "left_anti")
        .join(existing_ids, "customer_id", "left")
        .selectExpr(
            "customer_id",
            *TRACKED_COLUMNS,
            "updated_at",
            "IF(_is_stored, 'CHANGED', 'NEW') AS change_type",
        )
    )


def build_new_versions(exports: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build incremental versions for a dimension whose original exports are unavailable.

    Snapshots that are not newer than a customer's latest stored version are stale and ignored.
    """
    watermarks = dimension.groupBy("customer_id").agg(
        expr("max(valid_from) AS _latest")
    )
    new_snapshots = lookup_join(
        deduplicate_snapshots(exports), watermarks, ["customer_id"], key_source=exports
    ).filter("_latest IS NULL OR updated_at > _latest")
    timeline = Timeline("customer_id", "updated_at", exports)
    # Only a customer's first new snapshot is compared with the stored values.
    first_values = expr(f"IF(_previous IS NULL, {_TRACKED_VALUES}, NULL)")
    changes = _filter_changed_snapshots(timeline, new_snapshots).withColumn(
        "_first_values", first_values
    )
    changes_to_insert = lookup_join(
        changes,
        _get_current_values(dimension),
        ["customer_id"],
        "left_anti",
        condition="_first_values = _values",
        key_source=exports,
    )
    return _build_scd2_rows(timeline, changes_to_insert)


def merge_versions(dimension: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Merge ``new_versions`` into the dimension; ``action`` is KEPT, EXPIRED or INSERTED."""
    expiry_times = new_versions.groupBy("customer_id").agg(
        expr("min(valid_from) AS _closed_at")
    )
    should_expire = "is_current AND _closed_at IS NOT NULL"
    existing_versions = lookup_join(
        dimension, expiry_times, ["customer_id"]
    ).withColumns(
        {
            "valid_to": expr(f"IF({should_expire}, _closed_at, valid_to)"),
            "is_current": expr("is_current AND _closed_at IS NULL"),
            "action": expr(f"IF({should_expire}, 'EXPIRED', 'KEPT')"),
        }
    )
    return existing_versions.drop("_closed_at").unionByName(
        new_versions.withColumn("action", lit("INSERTED"))
    )


def find_history_conflicts(exports: DataFrame, versions: DataFrame) -> DataFrame:
    """Return customer IDs with a snapshot whose point-in-time version is different or missing.

    Only these customers' histories can change if ``versions`` is rebuilt with these exports added.
    """
    joined = join_valid_versions(
        deduplicate_snapshots(exports),
        versions.selectExpr(
            "customer_id", "valid_from", "valid_to", f"{_TRACKED_VALUES} _values"
        ),
        "customer_id",
        "updated_at",
        drawn_from=exports,
    )
    return (
        joined.filter(f"NOT {_TRACKED_VALUES} <=> _values")
        .select("customer_id")
        .distinct()
    )


def diff_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customers whose gapless histories differ; ``since`` is when they first diverge."""
    compare_columns = ["customer_id", "valid_from", *TRACKED_COLUMNS]
    version_counts = (
        old.select(*compare_columns)
        .unionByName(new.select(*compare_columns))
        .groupBy(*compare_columns)
        .count()
    )
    return (
        version_counts.filter("count = 1")
        .groupBy("customer_id")
        .agg(expr("min(valid_from) AS since"))
    )


def repair_versions(dimension: DataFrame) -> DataFrame:
    """Deduplicate by customer and ``valid_from``, then rebuild contiguous validity intervals.

    Only the latest version is marked current. The ``_stored`` column holds the original row.
    """
    order_by = ["customer_sk", *TRACKED_COLUMNS, "valid_to", "is_current"]
    versions = latest_per_key(dimension, ["customer_id", "valid_from"], order_by)
    contiguous_versions = Timeline("customer_id", "valid_from", dimension).with_next(
        versions.withColumn("_stored", struct(*dimension.columns)),
        "valid_to",
        "valid_from",
    )
    return contiguous_versions.withColumn("is_current", expr("valid_to IS NULL"))


def customer_history(dimension: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Return versions in chronological order; ties on ``valid_from`` share a ``version_no``."""
    if customer_id is not None:
        dimension = dimension.filter(col("customer_id") == customer_id)
    ranked = Timeline("customer_id", "valid_from", dimension).with_rank(
        dimension, "version_no"
    )
    # Salt the sort key with the partition ID so a heavily duplicated version can span partitions.
    return ranked.orderBy("customer_id", "valid_from", spark_partition_id()).select(
        "customer_id",
        "version_no",
        "loyalty_status",
        "valid_from",
        "valid_to",
        "is_current",
    )


def get_customers_as_of(dimension: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's version at ``as_of``, resolving overlaps by latest ``valid_from``."""
    valid_versions = dimension.withColumn("_moment", lit(as_of)).filter(
        is_valid_at_sql("_moment")
    )
    latest_versions = latest_per_key(
        valid_versions, ["customer_id"], ["valid_from", "customer_sk", *TRACKED_COLUMNS]
    )
    return latest_versions.select(
        "customer_id", "customer_sk", *TRACKED_COLUMNS, "valid_from"
    )


def count_tier_transitions(dimension: DataFrame) -> DataFrame:
    """Count distinct customers per loyalty tier transition and UTC quarter."""
    version_key = ["customer_id", "valid_from"]
    versions = latest_per_key(dimension, version_key, ["customer_sk", "loyalty_status"])
    transitions = (
        Timeline(*version_key, dimension)
        .with_previous(versions, "_previous", "struct(loyalty_status)")
        .filter(
            "_previous IS NOT NULL AND NOT _previous.loyalty_status <=> loyalty_status"
        )
    )
    return transitions.groupBy(
        trunc(to_utc_date("valid_from"), "quarter").alias("quarter_start"),
        expr("_previous.loyalty_status AS from_tier"),
        expr("loyalty_status AS to_tier"),
    ).agg(expr("count(DISTINCT customer_id) AS customers"))


def find_missing_customers(exports: DataFrame, absent_days: int = 3) -> DataFrame:
    """Return customers missing from the full exports for at least ``absent_days`` days.

    Their last version stays current, so this is the only way to detect deletes. An export is
    dated by its ingestion date, unless its content is older than that of an earlier load. Such a
    late-arriving export is dated by the 99th percentile of its ``updated_at`` dates.
    """
    export_days = materialize(_get_export_days(exports))
    latest_export_day = export_days.agg(F.max("export_day")).scalar()
    customer_loads = exports.filter("customer_id IS NOT NULL").select(
        "customer_id", "ingestion_timestamp"
    )
    return (
        lookup_join(customer_loads, export_days, ["ingestion_timestamp"])
        .groupBy("customer_id")
        .agg(expr("max(export_day) AS last_exported"))
        .withColumn("days_absent", datediff(latest_export_day, "last_exported"))
        .filter(col("days_absent") >= absent_days)
    )


def find_linked_accounts(exports: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by shared email addresses."""
    normalized_email = (
        f"nullif(translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
    )
    raw_emails = (
        exports.filter("customer_id IS NOT NULL")
        .select("customer_id", "email")
        .distinct()
    )
    customer_emails = materialize(
        raw_emails.selectExpr("customer_id", f"{normalized_email} AS address")
    )
    # Link each account to the lowest customer ID sharing its address to avoid pairwise edges.
    hubs = (
        customer_emails.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(expr("min(customer_id) AS hub"), expr("max(customer_id) AS last_user"))
        .filter("hub != last_user")
    )
    edges = lookup_join(customer_emails, hubs, ["address"], "inner").select(
        "customer_id", "hub"
    )
    components = find_connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    members = lookup_join(components, group_sizes, ["group_id"], "inner").unionByName(
        group_sizes.selectExpr("group_id AS customer_id", "*")
    )
    all_customers = (
        customer_emails.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
    )
    return all_customers.selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _get_export_days(exports: DataFrame) -> DataFrame:
    """Return each load's ``export_day``. Window inputs are pre-aggregated by load and day."""
    daily_counts = exports.groupBy(
        "ingestion_timestamp", to_utc_date("updated_at").alias("day")
    ).count()
    dated_count_template = (
        "sum(IF(day IS NULL, 0, count)) OVER (PARTITION BY ingestion_timestamp {})"
    )
    reaches_p99 = f"100 * {dated_count_template.format('ORDER BY day')} >= 99 * {dated_count_template.format('')}"
    loads = (
        daily_counts.withColumn("reached", expr(reaches_p99))
        .groupBy("ingestion_timestamp")
        .agg(expr("min(IF(reached, day, NULL)) AS content_day"))
        .withColumn("load_day", to_utc_date("ingestion_timestamp"))
        .withColumn(
            "content_day", expr("IF(content_day > load_day, load_day, content_day)")
        )
    )
    is_late = "content_day < max(content_day) OVER (ORDER BY ingestion_timestamp)"
    export_day = f"IF({is_late}, content_day, load_day) AS export_day"
    return loads.selectExpr("ingestion_timestamp", export_day)


def _filter_valid_exports(exports: DataFrame) -> DataFrame:
    return exports.filter(_HAS_REQUIRED_FIELDS).select(
        "customer_id", "updated_at", *_SNAPSHOT_ORDER_COLUMNS
    )


def _get_current_values(dimension: DataFrame) -> DataFrame:
    current_versions = dimension.filter("is_current")
    return current_versions.selectExpr(
        "customer_id", f"{_TRACKED_VALUES} AS _values"
    ).distinct()


def _filter_changed_snapshots(timeline: Timeline, snapshots: DataFrame) -> DataFrame:
    lagged = timeline.with_previous(snapshots, "_previous", _TRACKED_VALUES)
    return lagged.filter(f"NOT {_TRACKED_VALUES} <=> _previous")


def _build_scd2_rows(timeline: Timeline, changes: DataFrame) -> DataFrame:
    return timeline.with_next(changes, "valid_to", "updated_at").select(
        version_surrogate_key("customer_id", "updated_at").alias("customer_sk"),
        "customer_id",
        *TRACKED_COLUMNS,
        expr("updated_at AS valid_from"),
        "valid_to",
        expr("valid_to IS NULL AS is_current"),
    )
