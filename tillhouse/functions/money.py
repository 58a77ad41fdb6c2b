"""Monetary sums that do not depend on row order.

Amounts are doubles, so the rounding error of a plain sum depends on the order of addition.
Whole cents sum exactly as doubles, and much faster than decimals, so they are summed
separately from fractional cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def sum_cents(amount: str) -> Column:
    """Sum the SQL expression ``amount`` as unrounded cents, which can be re-aggregated."""
    whole_cents = f"rint(({amount}) * 100)"
    return expr(f"sum({whole_cents}) + sum(({amount}) - {whole_cents} / 100) * 100")


def cents_to_amount(cents: Column) -> Column:
    """Convert cents to an amount with two decimal places, rounding half away from zero."""
    denoised_cents = F.round(cents, 6)
    return F.round(denoised_cents) / 100


def sum_money(amount: str) -> Column:
    """Sum the SQL expression ``amount`` to the nearest cent; null if there are no values."""
    return cents_to_amount(sum_cents(amount))
