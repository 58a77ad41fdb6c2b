"""Helpers for building small DataFrames and comparing results. All test rows are synthetic."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.datasets import INPUT_COLUMNS
from tillhouse.sources.frames import Columns, parse_columns
from tillhouse.sources.warehouse import Table, Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def at(day: float, **offset: float) -> datetime:
    """Return the UTC timestamp for ``day`` of February 2026, plus ``offset`` (``timedelta`` kwargs)."""
    return datetime(2026, 2, 1, tzinfo=UTC) + timedelta(day - 1, **offset)


def feb_date(day: int) -> date:
    """Return the date for ``day`` of February 2026."""
    return at(day).date()


def create_arrow_table(
    columns: Columns | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from mappings or tuples, given a schema or an input table name."""
    if isinstance(columns, str):
        columns = INPUT_COLUMNS.get(columns) or parse_columns(columns)
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(spark: SparkSession, columns: Columns | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame using ``create_arrow_table``."""
    return spark.createDataFrame(create_arrow_table(columns, rows))


def write_inputs(input_dir: Path, **rows_by_table: Iterable) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_COLUMNS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``input_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_COLUMNS:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if name in query:
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def row_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the multiset of rows, optionally projected to ``columns``. One column gives scalar keys."""
    tuples = (
        tuple(_normalize_value(row[name]) for name in columns or row)
        for row in records(data)
    )
    return Counter(row[0] if len(columns) == 1 else row for row in tuples)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _schema_signature(left) == _schema_signature(right), (
        _schema_signature(left),
        _schema_signature(right),
    )
    actual_rows = row_multiset(left)
    expected_rows = row_multiset(right)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that each evaluation adds the number of rows read to ``counter``."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def local_path(uri: str) -> Path:
    """Convert a Spark file URI to a local path."""
    return Path(unquote(urlparse(uri).path))


def list_data_files(
    warehouse: Warehouse, table: Table, partition: str = "**"
) -> set[Path]:
    """Return a table's data files. File names are unique per write, so they reveal rewrites."""
    files = set(local_path(warehouse.path(table)).glob(f"{partition}/part-*"))
    assert files
    return files


def write_landing_files(
    root: Path, files: Mapping[str, list[str]], landed_at: datetime | None = None
) -> str:
    """Write text files under a landing directory, using ``landed_at`` as their modification time."""
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        os.utime(path, ((landed_at or at(1)).timestamp(),) * 2)
    return str(root)


class InjectedFailure(Exception):
    """Raised by tests to simulate a job failure."""


def inject_failure(method: str, table: Table):
    """Return a patch that makes a ``Warehouse`` method raise ``InjectedFailure`` for ``table``."""
    original = getattr(Warehouse, method)

    def fail_on_table(warehouse, target, *args, **kwargs):
        if target.name == table.name:
            raise InjectedFailure
        return original(warehouse, target, *args, **kwargs)

    return patch.object(Warehouse, method, fail_on_table)


def till_event(**changes) -> dict:
    """Build a valid point-of-sale (POS) event."""
    return {
        "transaction_id": "T1",
        "store_id": "S1",
        "customer_id": "C1",
        "product_id": "P1",
        "transaction_date": feb_date(10),
        "quantity": 1,
        "unit_price": 5.0,
        "amount": 5.0,
        "event_type": "purchase",
        "currency": "USD",
        "event_timestamp": at(10, hours=12),
        "ingestion_timestamp": at(10, hours=13),
    } | changes


def web_order(**changes) -> dict:
    """Build a valid e-commerce order."""
    return {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "P1",
        "order_date": feb_date(10),
        "quantity": 1,
        "unit_price": 7.0,
        "store_id": "WEB",
        "total_amount": 7.0,
        "payment_type": "card",
        "event_timestamp": at(10, hours=12),
        "ingestion_timestamp": at(10, hours=13),
    } | changes


def export(day: float | None, tier: str | None, **changes) -> dict:
    """Build a customer export row last updated on ``day``."""
    return {
        "customer_id": "C1",
        "first_name": "Ana",
        "loyalty_status": tier,
        "updated_at": None if day is None else at(day),
        "ingestion_timestamp": at(27),
    } | changes


def customer_version(
    key: int, start_day: float, end_day: float | None, **changes
) -> dict:
    """Build an SCD Type 2 customer row valid from ``start_day`` to ``end_day``."""
    return {
        "customer_sk": key,
        "customer_id": "C1",
        "first_name": "Ana",
        "loyalty_status": "Bronze",
        "valid_from": at(start_day),
        "valid_to": None if end_day is None else at(end_day),
        "is_current": end_day is None,
    } | changes


def fact_sale(transaction_id: str, day: int | None, **changes) -> dict:
    """Build a sales fact table row."""
    return {
        "transaction_id": transaction_id,
        "customer_sk": 1,
        "product_id": "P1",
        "transaction_date": None if day is None else feb_date(day),
        "quantity": 1,
        "unit_price": 2.0,
        "total_amount": 2.0,
        "source_system": "pos",
        "created_at": at(1),
    } | changes


def _normalize_value(value):
    return float(f"{value:.13g}") if isinstance(value, float) else value


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).removeprefix("large_").split("[")[0]) for f in table.schema
    ]
