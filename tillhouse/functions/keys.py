"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNKNOWN_KEY = -1


def version_surrogate_key(natural_key: str, valid_from: str) -> Column:
    """Return a non-negative key: 63 bits of the SHA-256 of the natural key and start time.

    Hashing needs no coordination between tasks or runs, so rebuilds, merges and streams
    all assign the same surrogate key to a given version.
    """
    digest = f"sha2(concat({natural_key}, '|', unix_micros({valid_from})), 256)"
    return expr(f"CAST(conv(left({digest}, 16), 16, -10) AS BIGINT) & {2**63 - 1}L")
