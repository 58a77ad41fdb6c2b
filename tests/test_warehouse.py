"""Tests for warehouse table guarantees across failures and restarts."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    InjectedFailure,
    row_multiset,
    list_data_files,
    create_df,
    local_path,
    feb_date,
    records,
    inject_failure,
    fact_sale,
)
from tillhouse.sources.frames import parse_columns
from tillhouse.sources.scratch import materialize, scratch_path, scratch_scope
from tillhouse.sources.warehouse import Table, TableUnavailable, Warehouse
from tillhouse.tables import FACT, batched_table

NOTES = batched_table("notes", parse_columns("id string, text string"), required=["id"])


def _create_sales_df(spark, *sales):
    return create_df(spark, "prior_facts", [fact_sale(*sale) for sale in sales])


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("made up")
    with pytest.raises(ValueError, match="no warehouse"):
        Warehouse(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["..", "a/b", "", "a*"])
def test_rejects_path_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.create(Table(name, {"id": "string"}))


def test_altered_schema_survives_restart_and_repeated_create(spark, warehouse):
    with pytest.raises(TableUnavailable):
        warehouse.read(NOTES)
    warehouse.write_batch(NOTES, create_df(spark, NOTES.columns, [("a", "old")]), "1")
    warehouse.alter(NOTES, add={"stars": "bigint", "text": "bigint"}, relax=["id"])

    restarted = Warehouse(spark, warehouse.root)
    restarted.create(NOTES)
    restarted.write_batch(NOTES, create_df(spark, "stars bigint", [(5,)]), "2")
    stored_rows = row_multiset(restarted.read(NOTES), "id", "text", "stars")
    assert stored_rows == {("a", "old", None): 1, (None, None, 5): 1}


def test_retried_batch_overwrites_previous_attempt(spark, warehouse):
    for batch_id, ids in [("1", "ab"), ("2", "c"), ("3", "d"), ("2", "e"), ("3", "")]:
        warehouse.write_batch(
            NOTES, create_df(spark, "id string", [(i,) for i in ids]), batch_id
        )
    assert sorted(row_multiset(warehouse.read(NOTES), "id").elements()) == [
        "a",
        "b",
        "e",
    ]


def test_null_in_required_column_fails_write_and_leaves_table_unchanged(
    spark, warehouse
):
    warehouse.replace(FACT, _create_sales_df(spark, ("T1", 1)))
    with pytest.raises(Exception, match="transaction_id is required"):
        warehouse.replace(FACT, _create_sales_df(spark, ("T2", 1), (None, 2)))
    assert row_multiset(warehouse.read(FACT), "transaction_id") == {"T1": 1}


def test_replace_where_overwrites_or_clears_only_target_partitions(spark, warehouse):
    warehouse.replace(
        FACT, _create_sales_df(spark, ("T1", 1), ("T2", 2), ("T3", 3), ("T4", None))
    )
    untouched_files = list_data_files(warehouse, FACT, "*-03")
    target_dates = [str(feb_date(1)), str(feb_date(2)), None]
    warehouse.replace_where(
        FACT, "transaction_date", target_dates, _create_sales_df(spark, ("T5", 2))
    )
    assert row_multiset(warehouse.read(FACT), "transaction_id") == {"T3": 1, "T5": 1}
    assert list_data_files(warehouse, FACT, "*-03") == untouched_files
    assert {
        local_path(f) for f in warehouse.read(FACT, [str(feb_date(3))]).inputFiles()
    } == untouched_files


def test_interrupted_rewrite_blocks_reads_until_recovered(spark, warehouse):
    warehouse.replace(FACT, _create_sales_df(spark, ("T1", 1), ("T2", 2)))
    updated_df = _create_sales_df(spark, ("T1", 2), ("T2", 2))
    with inject_failure("_empty_partitions", FACT), pytest.raises(InjectedFailure):
        warehouse.replace_where(
            FACT, "transaction_date", [str(feb_date(1)), str(feb_date(2))], updated_df
        )

    restarted = Warehouse(spark, warehouse.root)
    with pytest.raises(TableUnavailable):
        restarted.read(FACT)
    expected = {("T1", feb_date(2)): 1, ("T2", feb_date(2)): 1}
    assert (
        row_multiset(
            restarted.read_for_update(FACT), "transaction_id", "transaction_date"
        )
        == expected
    )
    restarted.replace(FACT, _create_sales_df(spark, ("T9", 9)))
    assert row_multiset(restarted.read_for_update(FACT), "transaction_id") == {"T9": 1}


def test_rows_from_uncommitted_initial_write_are_never_visible(spark, warehouse):
    with inject_failure("keep_readable", FACT), pytest.raises(InjectedFailure):
        warehouse.replace(FACT, _create_sales_df(spark, ("T1", 1)))
    assert list_data_files(warehouse, FACT) and warehouse.read(FACT).isEmpty()
    warehouse.append(FACT, _create_sales_df(spark, ("T2", 2)))
    assert row_multiset(warehouse.read(FACT), "transaction_id") == {"T2": 1}


def test_retried_initial_write_is_direct_and_later_failure_preserves_data(
    spark, warehouse
):
    invalid_df = _create_sales_df(spark, ("T1", 1), (None, 2))
    with inject_failure("rewriting", FACT):
        with pytest.raises(Exception, match="transaction_id is required"):
            warehouse.replace(FACT, invalid_df)
        with inject_failure("keep_readable", FACT), pytest.raises(InjectedFailure):
            warehouse.replace(FACT, _create_sales_df(spark, ("T1", 1)))
        existing_df = warehouse.read(FACT).select(*invalid_df.columns)
        warehouse.replace(
            FACT,
            existing_df.union(
                _create_sales_df(spark, ("T2", 2), ("T2", 2), ("", None))
            ),
        )
    with pytest.raises(Exception, match="transaction_id is required"):
        warehouse.replace(FACT, invalid_df)
    assert row_multiset(warehouse.read(FACT), "transaction_id") == {"T2": 2, "": 1}


def test_truncated_table_is_readable_as_plain_parquet(spark, warehouse):
    warehouse.replace(FACT, _create_sales_df(spark, ("T1", 1)))
    warehouse.replace(FACT, warehouse.read(FACT).limit(0))
    parquet_df = spark.read.parquet(warehouse.path(FACT))
    assert parquet_df.count() == 0 and set(parquet_df.columns) == set(FACT.columns)


@pytest.mark.parametrize("by_range", [False, True])
def test_fact_files_are_sorted_by_customer_and_product(spark, warehouse, by_range):
    sales = [
        fact_sale(f"T{n}", 1 + n % 2, customer_sk=n * 7 % 5, product_id=f"P{n * 3 % 7}")
        for n in range(60)
    ]
    warehouse.replace(FACT, create_df(spark, "prior_facts", sales), by_range=by_range)
    for path in list_data_files(warehouse, FACT):
        sort_keys = [
            (r["customer_sk"], r["product_id"])
            for r in records(pq.ParquetFile(path).read())
        ]
        assert sort_keys == sorted(sort_keys)


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert inner_path.is_relative_to(Path(spark.conf.get("spark.checkpoint.dir")))
    assert not inner_path.parent.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(sparkContext=Mock(master=master))
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "rows")


def test_multi_copy_table_never_exposes_partial_or_stale_data(spark, warehouse):
    table = Table("totals", {"id": "string"}, cluster_by=("id",), copies=2, buckets=3)
    for ids in ("abcdefg", "hijklmn", "o", ""):
        snapshot_df = warehouse.read_for_update(table)
        snapshot_rows = row_multiset(snapshot_df)
        warehouse.replace(table, create_df(spark, "id string", zip(ids)))
        assert row_multiset(snapshot_df) == snapshot_rows
        with inject_failure("_write", table), pytest.raises(InjectedFailure):
            warehouse.replace(table, create_df(spark, "id string", zip("xyz")))
        assert sorted(row_multiset(warehouse.read(table), "id").elements()) == list(ids)
