"""Apply incremental updates to the SCD Type 2 customer dimension.

``merge_customers`` extends a history whose original exports are unavailable, so it can only append
newer versions. ``repair_history`` uses all exports and also handles late-arriving records. The
dimension records its source, which ``update_history`` uses to choose the safe strategy.
Both strategies rewrite only the buckets that contain changed customers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.operators import customers
from tillhouse.operators.integrity import find_duplicate_keys
from tillhouse.operators.intervals import join_valid_versions
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.frames import (
    parse_columns,
    create_empty_df,
    in_partitions,
    get_partition_values,
)
from tillhouse.sources.rotation import BUCKET
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Partitions, Warehouse
from tillhouse.tables import DIM_CUSTOMERS, FACT

log = logging.getLogger(__name__)

_CUSTOMER_JOIN_KEYS = ["customer_id"]
_REKEYED_SALE_COLUMNS = parse_columns(
    """transaction_id string, customer_id string, created_at timestamp, old_valid_from timestamp,
    new_valid_from timestamp, old_loyalty_status string, new_loyalty_status string"""
)


def merge_customers(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Expire changed versions and insert new ones in a single write.

    Returns the stored rows with their ``action``.
    """
    existing = warehouse.read_for_update(DIM_CUSTOMERS)
    new_versions = materialize(customers.build_new_versions(exports, existing))
    if buckets := _buckets(new_versions):
        merged = customers.merge_versions(
            warehouse.read(DIM_CUSTOMERS, buckets), new_versions
        )
        warehouse.replace(DIM_CUSTOMERS, merged, buckets=buckets)
    return customers.merge_versions(existing, new_versions)


def add_unknown_customer(warehouse: Warehouse) -> None:
    """Insert the unknown customer row that unmatched sales reference, unless its key exists."""
    if (
        warehouse.read_for_update(DIM_CUSTOMERS)
        .filter(f"customer_sk = {UNKNOWN_KEY}")
        .isEmpty()
    ):
        unknown = customers.unknown_customer(warehouse.spark)
        buckets = _buckets(unknown)
        updated = warehouse.read(DIM_CUSTOMERS, buckets).unionByName(unknown)
        warehouse.replace(DIM_CUSTOMERS, updated, buckets=buckets)


def warn_on_key_collisions(warehouse: Warehouse) -> None:
    """Log each surrogate key collision. Keys are 63-bit hashes, so collisions are very rare."""
    collisions = find_duplicate_keys(warehouse.read(DIM_CUSTOMERS), "customer_sk")
    for key, version_count in collisions.toLocalIterator():
        log.warning("%d customer versions share the key %d", version_count, key)


def repair_history(
    warehouse: Warehouse, exports: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Rebuild the customer histories that conflict with ``arrivals`` and rekey their sales.

    ``exports`` holds all exported rows, including ``arrivals``. Returns the sales whose customer
    version has a different ``valid_from`` or tier. The dimension is written last, so a retry after
    an earlier failure detects the same differences and repeats the same work.
    """
    buckets = _buckets(arrivals)
    if BUCKET in exports.columns:
        exports = exports.filter(in_partitions(BUCKET, buckets))
    existing = customers.exclude_unknown_customer(
        warehouse.read_for_update(DIM_CUSTOMERS, buckets)
    )
    conflicts = materialize(customers.find_history_conflicts(arrivals, existing))
    rebuilt = materialize(
        customers.build_customer_versions(_filter_by_customers(exports, conflicts))
    )
    changed = materialize(
        customers.diff_histories(_filter_by_customers(existing, conflicts), rebuilt)
    )
    earliest_change_micros = changed.selectExpr("unix_micros(min(since))").first()[0]
    rekeyed_sales = create_empty_df(warehouse.spark, _REKEYED_SALE_COLUMNS)
    if earliest_change_micros is None:
        return rekeyed_sales

    if warehouse.is_written(FACT):
        facts = warehouse.read_for_update(FACT)
        recent_facts = facts.filter(
            f"created_at >= timestamp_micros({earliest_change_micros})"
        )
        rekeyed_sales = materialize(
            _find_sales_to_rekey(recent_facts, changed, existing, rebuilt)
        )
        _update_fact_customer_keys(
            warehouse, facts, rekeyed_sales.filter("stored_sk != new_customer_sk")
        )

    buckets = _buckets(changed)
    bucket_rows = warehouse.read(DIM_CUSTOMERS, buckets)
    unchanged = lookup_join(
        bucket_rows,
        changed,
        _CUSTOMER_JOIN_KEYS,
        "left_anti",
        condition=customers.IS_KNOWN_CUSTOMER,
    )
    updated = unchanged.unionByName(_filter_by_customers(rebuilt, changed))
    origin = warehouse.origin(DIM_CUSTOMERS)
    warehouse.replace(DIM_CUSTOMERS, updated, buckets=buckets, origin=origin)
    return rekeyed_sales.select(*_REKEYED_SALE_COLUMNS)


def update_history(
    warehouse: Warehouse, exports: DataFrame, arrivals: DataFrame, source: str
) -> None:
    """Apply ``arrivals`` to the dimension. ``exports`` holds all rows of the ``source`` table.

    The history is rebuilt only if it was derived solely from that table. Any other history, such
    as an adopted one, has versions missing from these exports and is merged into instead.
    """
    if not warehouse.is_written(DIM_CUSTOMERS):
        has_sales = warehouse.is_written(FACT)
        initial_dim = customers.build_customer_dimension(
            exports.limit(0) if has_sales else exports
        )
        warehouse.replace(DIM_CUSTOMERS, initial_dim, origin=source)
        if not has_sales:
            return
    if warehouse.origin(DIM_CUSTOMERS) == source:
        repair_history(warehouse, exports, arrivals)
    else:
        merge_customers(warehouse, arrivals)
        add_unknown_customer(warehouse)


def history_may_overlap(warehouse: Warehouse) -> bool:
    """Return whether the history has no recorded origin and so may have overlapping versions."""
    return warehouse.origin(DIM_CUSTOMERS) is None


def _buckets(df: DataFrame) -> Partitions:
    return get_partition_values(df.select(DIM_CUSTOMERS.bucket), BUCKET)


def _filter_by_customers(df: DataFrame, customer_ids: DataFrame) -> DataFrame:
    return lookup_join(df, customer_ids, _CUSTOMER_JOIN_KEYS, "left_semi")


def _find_sales_to_rekey(
    facts: DataFrame, changed: DataFrame, old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Find sales of ``changed`` customers whose version start or tier differs between histories."""
    candidates = lookup_join(
        facts,
        changed,
        _CUSTOMER_JOIN_KEYS,
        "left_semi",
        condition="created_at >= since",
    )
    sales = candidates.withColumnRenamed("customer_sk", "stored_sk").select(
        "transaction_id", "transaction_date", "customer_id", "created_at", "stored_sk"
    )
    version_columns = ("customer_sk", "valid_from", "loyalty_status")
    for prefix, history in {"old": old_history, "new": new_history}.items():
        versions = _filter_by_customers(history, changed).select(
            "customer_id", "valid_to", *version_columns
        )
        sales = (
            join_valid_versions(
                sales, versions, "customer_id", "created_at", drawn_from=facts
            )
            .withColumnsRenamed(
                {column: f"{prefix}_{column}" for column in version_columns}
            )
            .drop("valid_to")
        )
    is_unchanged = "old_valid_from <=> new_valid_from AND old_loyalty_status <=> new_loyalty_status"
    new_key = expr(f"coalesce(new_customer_sk, {UNKNOWN_KEY})")
    return sales.filter(f"NOT ({is_unchanged})").withColumn("new_customer_sk", new_key)


def _update_fact_customer_keys(
    warehouse: Warehouse, facts: DataFrame, rekeyed_sales: DataFrame
) -> None:
    partition_dates = get_partition_values(rekeyed_sales, "transaction_date")
    affected_facts = facts.filter(in_partitions("transaction_date", partition_dates))
    key_updates = rekeyed_sales.select(
        "transaction_id", "new_customer_sk", "new_valid_from"
    )
    valid_from_sql = "nvl2(new_customer_sk, new_valid_from, customer_valid_from)"
    updated_facts = lookup_join(
        affected_facts, key_updates, ["transaction_id"]
    ).withColumns(
        {
            "customer_sk": expr("coalesce(new_customer_sk, customer_sk)"),
            "customer_valid_from": expr(valid_from_sql),
        }
    )
    warehouse.replace_where(FACT, "transaction_date", partition_dates, updated_facts)
