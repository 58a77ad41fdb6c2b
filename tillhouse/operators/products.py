"""Build the product dimension (SCD Type 1) and stock reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.sizes import with_accurate_size

_SNAPSHOT_ORDER_COLUMNS = (
    "latest_update",
    "store_id",
    "ingestion_timestamp",
    "current_price",
    "product_name",
)


def get_current_products(
    inventory: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each product's latest name and price across ``inventory`` and ``existing`` rows.

    Snapshots are ordered by update time first, so late-arriving data cannot overwrite newer data.
    """
    column_mapping = {"last_updated": "latest_update", "price": "current_price"}
    candidates = inventory.withColumnsRenamed(column_mapping).select(
        "product_id", *_SNAPSHOT_ORDER_COLUMNS
    )
    if existing is not None:
        candidates = candidates.unionByName(existing.select(*candidates.columns))
    return latest_per_key(candidates, ["product_id"], _SNAPSHOT_ORDER_COLUMNS)


def build_product_dimension(
    inventory: DataFrame, run_time: datetime, existing: DataFrame | None = None
) -> DataFrame:
    """Return the output of ``get_current_products`` with ``loaded_at`` set to ``run_time``."""
    return get_current_products(inventory, existing).withColumn(
        "loaded_at", lit(run_time)
    )


def enrich_with_products(
    facts: DataFrame, products: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Add ``product_name``, ``current_price`` and ``product_known``, keeping unmatched sales."""
    lookup = products.selectExpr(
        "product_id", "product_name", "current_price", "true AS _found"
    )
    joined = lookup_join(
        facts, with_accurate_size(lookup), ["product_id"], key_source=key_source
    )
    return joined.withColumn("product_known", expr("_found IS NOT NULL")).drop("_found")


def compute_stock_cover(
    inventory: DataFrame, sales: DataFrame, end_date: date, lookback_days: int = 7
) -> DataFrame:
    """Compute days of cover per product from sales over the ``lookback_days`` through ``end_date``.

    ``sales`` must have one row per transaction. Returns (negative amounts) reduce net units sold.
    """
    latest_inventory = latest_per_key(
        inventory.filter("product_id IS NOT NULL"),
        ["product_id", "store_id"],
        ["last_updated", "ingestion_timestamp", "quantity"],
    )
    stock = latest_inventory.groupBy("product_id").agg(
        expr("sum(coalesce(quantity, 0)) AS stock_units")
    )
    units_sold = (
        sales.filter(
            col("transaction_date").between(
                end_date - timedelta(lookback_days - 1), end_date
            )
        )
        .groupBy("product_id")
        .agg(expr("sum(IF(total_amount < 0, -quantity, quantity)) AS net_units"))
    )
    return stock.join(units_sold, "product_id", "left").selectExpr(
        "product_id",
        "stock_units",
        "coalesce(net_units, 0) AS units_sold",
        f"IF(net_units > 0, {lookback_days}D * stock_units / net_units, NULL) AS days_of_cover",
    )
