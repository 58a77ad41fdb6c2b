"""Helpers for DataFrames with a fixed schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from tillhouse.functions.text import sql_text

Columns = Mapping[str, str]


def parse_columns(ddl: str) -> dict[str, str]:
    """Parse column names and types from a string such as ``"id string, amount double"``."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(columns: Columns) -> str:
    """Return a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast ``columns`` by name, filling any missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def with_computed_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add expensive SQL ``expressions`` as columns that are evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it, but
    does not inline through a generator.
    """
    if not expressions:
        return df
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame without the Python workers that ``createDataFrame`` starts."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(
        lit(rows_json), f"array<struct<{to_ddl(columns)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return create_literal_df(spark, [], columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def get_partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct values of a partition column as strings, one per partition folder."""
    distinct_df = df.select(column).distinct().selectExpr(f"CAST({column} AS STRING)")
    return [row[0] for row in distinct_df.collect()]


def compute_content_hash(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows in ``df``."""
    row_hash = "xxhash64(to_json(struct(*), map('timeZone', 'UTC')), *)"
    row_count, hash_sum = (
        df.selectExpr(f"{row_hash} AS h")
        .selectExpr("count(*)", "coalesce(sum(CAST(h AS DECIMAL(20))), 0)")
        .first()
    )
    return f"rows-{row_count}-{int(hash_sum) % 2**64:016x}"


def in_partitions(column: str, values: Sequence[str | None]) -> Column:
    """Build a predicate matching ``values`` from ``get_partition_values``. It is never null."""
    literals = ", ".join(sql_text(value) for value in values if value is not None)
    in_clause = f"CAST({column} AS STRING) IN ({literals})" if literals else "false"
    return expr(f"IF({column} IS NULL, {None in values}, {in_clause})")
