"""Validation rules that split each sales channel's data into clean and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse import tables
from tillhouse.functions.text import matches_sql, sql_text
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.warehouse import Table

BLANK_STORE = "store_id IS NULL OR " + matches_sql("store_id", r"\p{IsWhite_Space}*+")

# (rejection reason, condition) pairs. A row gets the first reason whose condition is true.
POS_VALIDATION_RULES = (
    ("NULL_CUSTOMER_ID", "customer_id IS NULL"),
    ("EMPTY_STORE_ID", BLANK_STORE),
    ("INVALID_AMOUNT", "amount IS NULL"),
    ("INVALID_QUANTITY", "quantity IS NULL"),
    ("NEGATIVE_PURCHASE_AMOUNT", "amount < 0 AND event_type != 'return'"),
    ("INVALID_QUANTITY_RANGE", "quantity <= 0"),
    ("NULL_TIMESTAMP", "event_timestamp IS NULL"),
    ("NULL_TRANSACTION_DATE", "transaction_date IS NULL"),
    ("UNKNOWN_REJECTION", "unit_price IS NULL OR (amount < 0 AND event_type IS NULL)"),
)
ORDER_VALIDATION_RULES = (
    ("NULL_CUSTOMER_ID", "customer_id IS NULL"),
    ("NULL_ORDER_ID", "order_id IS NULL"),
    ("INVALID_AMOUNT", "total_amount IS NULL"),
    ("NEGATIVE_AMOUNT", "total_amount < 0"),
    ("INVALID_QUANTITY", "quantity <= 0"),
    ("NULL_TIMESTAMP", "event_timestamp IS NULL"),
    ("UNKNOWN_REJECTION", "quantity IS NULL"),
)

# Columns that staff can correct, named as in the POS feed.
FIXABLE_COLUMNS = (
    "store_id",
    "customer_id",
    "product_id",
    "transaction_date",
    "quantity",
    "unit_price",
    "amount",
    "event_type",
    "event_timestamp",
)


@dataclass(frozen=True)
class Channel:
    """A sales channel's validation rules, tables and mapping from POS column names to its own."""

    source_system: str
    rules: Sequence[tuple[str, str]]
    staging_table: Table
    clean_table: Table
    quarantine_table: Table
    own_names: Mapping[str, str] = field(default_factory=dict)

    def column(self, pos_name: str) -> str:
        """Map a POS column name to this channel's column name."""
        return self.own_names.get(pos_name, pos_name)


POS = Channel(
    "pos", POS_VALIDATION_RULES, tables.STG_POS, tables.CLEAN_POS, tables.QUARANTINE_POS
)
ECOMMERCE = Channel(
    "ecommerce",
    ORDER_VALIDATION_RULES,
    tables.STG_ORDERS,
    tables.CLEAN_ORDERS,
    tables.QUARANTINE_ORDERS,
    {
        "transaction_id": "order_id",
        "transaction_date": "order_date",
        "amount": "total_amount",
    },
)
CHANNELS = (POS, ECOMMERCE)


def rejection_reason(channel: Channel) -> Column:
    """Return the first matching rejection reason, or null for a valid row."""
    cases = " ".join(
        f"WHEN {condition} THEN {sql_text(reason)}"
        for reason, condition in channel.rules
    )
    return expr(f"CASE {cases} END")


def is_clean(channel: Channel) -> Column:
    """Build a predicate for valid rows whose null checks can be pushed down to the Parquet scan."""
    return expr(
        " AND ".join(f"({condition}) IS NOT TRUE" for _, condition in channel.rules)
    )


def filter_valid_rows(
    staged: DataFrame, channel: Channel, run_time: datetime
) -> DataFrame:
    """Return the rows that pass every rule, with a ``cleansed_at`` timestamp."""
    return staged.filter(is_clean(channel)).withColumn("cleansed_at", lit(run_time))


def rejected_rows(staged: DataFrame, channel: Channel, run_time: datetime) -> DataFrame:
    """Return the rows that fail validation, with ``rejection_reason`` and ``quarantined_at``."""
    return staged.filter(~is_clean(channel)).withColumns(
        {"rejection_reason": rejection_reason(channel), "quarantined_at": lit(run_time)}
    )


def apply_fixes(rejected: DataFrame, fixes: DataFrame, channel: Channel) -> DataFrame:
    """Apply the latest fix to each rejected row and revalidate it.

    Adds ``fix_id`` and ``old_reason``; ``rejection_reason`` becomes null for rows that now pass.
    """
    fixable_columns = {
        channel.column(c): c
        for c in FIXABLE_COLUMNS
        if channel.column(c) in rejected.columns
    }
    join_key = channel.column("transaction_id")
    channel_fixes = fixes.filter(col("source_system") == channel.source_system)
    latest_fixes = latest_per_key(
        channel_fixes, ["record_id"], ["fixed_at", "fix_id"]
    ).selectExpr(
        f"record_id AS {join_key}",
        "fix_id",
        *(f"{pos_name} AS _fixed_{name}" for name, pos_name in fixable_columns.items()),
    )
    corrected = lookup_join(rejected, latest_fixes, [join_key]).selectExpr(
        *(
            f"coalesce(_fixed_{c}, {c}) AS {c}" if c in fixable_columns else c
            for c in rejected.columns
        ),
        "fix_id",
        "rejection_reason AS old_reason",
    )
    return corrected.withColumn("rejection_reason", rejection_reason(channel))
