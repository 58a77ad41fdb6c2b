"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

# Matches a word in ASCII-lowercased text: a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters. Unlike ``lower``, this leaves non-ASCII letters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Tokenize ``text`` into ASCII-lowercased words. Null yields an empty array."""
    return regexp_extract_all(ascii_lower(null_to_empty(text)), lit(WORD_PATTERN), 0)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def content_hash(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of text or bytes, as a join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def row_key(row_id: Column, text: Column) -> Column:
    """Return a non-null composite key shared only by rows with the same id and text.

    Duplicate texts with different ids get different keys, which avoids partition skew.
    """
    return struct(row_id.alias("id"), xxhash64(text).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that is not already used in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
