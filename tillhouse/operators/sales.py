"""Build sales facts from both channels: conform, deduplicate and look up customer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.functions.money import sum_cents, cents_to_amount
from tillhouse.functions.text import sql_text
from tillhouse.functions.utc import to_utc_date
from tillhouse.operators.cleansing import ECOMMERCE, POS, Channel, is_clean
from tillhouse.operators.intervals import join_valid_versions
from tillhouse.operators.ranking import latest_per_key
from tillhouse.tables import FACT

# Deduplication keeps the most recently ingested record. The other columns are deterministic
# tie-breakers; the first four columns are enough to determine the channel and amount.
AMOUNT_ORDER_COLUMNS = (
    "ingestion_timestamp",
    "created_at",
    "source_system",
    "total_amount",
)
DEDUP_ORDER_COLUMNS = (
    *AMOUNT_ORDER_COLUMNS,
    "quantity",
    "unit_price",
    "transaction_date",
    "product_id",
    "customer_id",
)


def to_sales_schema(df: DataFrame, channel: Channel, *extra_columns: str) -> DataFrame:
    """Map one channel's rows to the common sales schema, followed by ``extra_columns``."""
    return df.selectExpr(
        f"{channel.column('transaction_id')} AS transaction_id",
        "customer_id",
        "product_id",
        f"{channel.column('transaction_date')} AS transaction_date",
        "quantity",
        "unit_price",
        f"{channel.column('amount')} AS total_amount",
        f"{sql_text(channel.source_system)} AS source_system",
        "event_timestamp AS created_at",
        "ingestion_timestamp",
        *extra_columns,
    )


def conform_sales(pos: DataFrame, orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Union POS events and e-commerce orders in the common schema, without deduplicating."""
    return to_sales_schema(pos, POS, *extra_columns).unionByName(
        to_sales_schema(orders, ECOMMERCE, *extra_columns)
    )


def clean_sales(staged_pos: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Return the staged rows that pass their channel's cleansing rules, in the common schema."""
    return conform_sales(
        staged_pos.filter(is_clean(POS)), staged_orders.filter(is_clean(ECOMMERCE))
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the latest ingested record per transaction across channels, dropping null IDs."""
    sales_with_id = sales.filter("transaction_id IS NOT NULL")
    return latest_per_key(sales_with_id, ["transaction_id"], DEDUP_ORDER_COLUMNS)


def fact_rows(
    sales: DataFrame, versions: DataFrame, *, may_overlap: bool = False
) -> DataFrame:
    """Deduplicate sales and assign the customer surrogate key valid at sale time, or -1 if none.

    Set ``may_overlap`` if validity intervals might overlap. When several versions match, the one
    with the latest ``valid_from`` is used, with ties broken by the highest surrogate key.
    """
    joined = join_valid_versions(
        deduplicate_sales(sales),
        versions.select("customer_id", "customer_sk", "valid_from", "valid_to"),
        "customer_id",
        "created_at",
        best_by=("valid_from", "customer_sk") if may_overlap else (),
        drawn_from=sales,
    )
    return (
        joined.withColumn("customer_sk", expr(f"coalesce(customer_sk, {UNKNOWN_KEY})"))
        .withColumnRenamed("valid_from", "customer_valid_from")
        .select(*FACT.columns)
    )


def compute_changes_by_load_day(
    existing_facts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the effect of upserting ``sales`` into ``existing_facts`` per UTC load day, in order.

    A day's effect on a transaction depends only on its previous state, so all days are computed
    in one pass. Duplicate records are aggregated to one row per transaction ID and day.
    """
    initial_state = existing_facts.groupBy("transaction_id").agg(
        expr("count(*) AS row_count"),
        (sum_cents("total_amount") / 100).alias("own_amount"),
        expr("max(ingestion_timestamp) AS loaded_at"),
    )
    daily_states = (
        sales.filter("transaction_id IS NOT NULL")
        .groupBy(
            "transaction_id", to_utc_date("ingestion_timestamp").alias("load_date")
        )
        .agg(
            expr("count(*) AS delivered"),
            expr("1L AS row_count"),
            expr(
                f"max(struct({', '.join(AMOUNT_ORDER_COLUMNS)})).total_amount AS own_amount"
            ),
            expr("max(ingestion_timestamp) AS loaded_at"),
        )
    )
    txn_window = "OVER (PARTITION BY transaction_id ORDER BY load_date NULLS FIRST)"
    # A backfilled day must not overwrite an amount stored by a later load.
    amount = f"IF(first(loaded_at) {txn_window} > loaded_at, first(own_amount) {txn_window}, own_amount)"
    states = daily_states.unionByName(initial_state, allowMissingColumns=True)
    transitions = states.withColumn("amount", expr(amount)).selectExpr(
        "*",
        f"lag(row_count, 1, 0) {txn_window} AS old_rows",
        f"lag(amount) {txn_window} AS old_amount",
    )
    daily_changes = transitions.groupBy("load_date").agg(
        expr("sum(delivered) AS delivered"),
        expr("count_if(old_rows = 0) AS inserted"),
        expr("count_if(old_rows > 0) AS updated"),
        expr("sum(row_count - old_rows) AS more_rows"),
        (sum_cents("nvl(amount, 0)") - sum_cents("nvl(old_amount, 0)")).alias(
            "more_cents"
        ),
    )
    cumulative_window = "OVER (ORDER BY load_date NULLS FIRST)"
    return daily_changes.select(
        "load_date",
        "delivered",
        "inserted",
        "updated",
        expr(f"sum(more_rows) {cumulative_window} AS fact_rows"),
        cents_to_amount(expr(f"sum(more_cents) {cumulative_window}")).alias(
            "fact_revenue"
        ),
    ).filter("load_date IS NOT NULL")
