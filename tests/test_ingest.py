"""Test ingestion of real files containing synthetic data, some of it deliberately malformed."""

from __future__ import annotations

import dataclasses
import json
from unittest.mock import patch

import pytest

from tests.support import (
    InjectedFailure,
    at,
    row_multiset,
    with_read_counter,
    create_df,
    write_landing_files,
    feb_date,
    get_physical_plan,
    records,
    inject_failure,
    write_inputs,
)
from tillhouse.plans.ingest import (
    ingest_folder,
    ingest_lines,
    load_feed,
    load_undeclared_csv,
    load_undeclared_json,
    list_completed_batches,
)
from tillhouse.plans.runs import Run
from tillhouse.sources.datasets import read_table
from tillhouse.sources.feeds import FEEDS, column_name, decode_feed, configure_feeds
from tillhouse.sources.landing import list_landing_files, read_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BAD_LINES, LOAD_LOG, STG_CUSTOMERS, STG_INVENTORY, STG_POS

VALID_LINE = '{"transaction_id": "T1", "quantity": "2"}'
ONLY_POS = {"pos": FEEDS["pos"]}


def _create_landing_lines_df(spark, files, landed_at=at(1)):
    rows = [
        (path, line_no, line, landed_at)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_df(spark, "landing_lines", rows)


def _get_file_outcomes(report):
    return set(
        row_multiset(
            report, "file_path", "status", "rows_loaded", "bad_lines"
        ).elements()
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "pos/long.json": [f"line {n}" * (n % 4) for n in range(3000)] + ["end"],
        "pos/day=1/a b+%41[1]{é}.json": ["first", "", "third"],
    }
    root = write_landing_files(tmp_path / "landing zone", files)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    actual = row_multiset(
        read_lines(session, root, list(files)), "file_path", "line_no", "line_text"
    )
    assert actual == row_multiset(
        _create_landing_lines_df(spark, files), "file_path", "line_no", "line_text"
    )
    assert set(
        row_multiset(list_landing_files(spark, root).filter("size > 0"), "file_path")
    ) == set(files)


def test_empty_landing_folder_returns_empty_report(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    assert ingest_folder(
        warehouse, str(tmp_path / "landing"), Run(), ONLY_POS
    ).isEmpty()


def test_every_file_is_reported_and_failures_are_isolated(warehouse, tmp_path, caplog):
    files = {
        "pos/at_limit.json": [VALID_LINE, "", *["{"] * 100],
        "pos/over_limit.json": [VALID_LINE, *["{"] * 101],
        "pos/no_bytes.json": [],
        "pos/upload.json.tmp": [VALID_LINE],
        "erp/header_only.csv": ["product_id,price"],
        "other/a.json": [VALID_LINE],
    }
    report = ingest_folder(
        warehouse, write_landing_files(tmp_path / "landing", files), Run()
    )
    assert _get_file_outcomes(report) == {
        ("pos/at_limit.json", "LOADED", 1, 100),
        ("pos/over_limit.json", "FAILED", 0, 101),
        ("pos/no_bytes.json", "EMPTY", 0, 0),
        ("pos/upload.json.tmp", "SKIPPED", 0, 0),
        ("erp/header_only.csv", "EMPTY", 0, 0),
        ("other/a.json", "SKIPPED", 0, 0),
    }
    staged = row_multiset(
        warehouse.read(STG_POS),
        "file_path",
        "line_no",
        "quantity",
        "ingestion_timestamp",
    )
    assert staged == {("pos/at_limit.json", 1, 2, at(1)): 1}
    assert row_multiset(warehouse.read(BAD_LINES), "line_text") == {"{": 201}
    assert "landing folder crm is missing" in caplog.text
    assert "landing folder erp" not in caplog.text
    assert "stg_erp_inventory is empty" in caplog.text


def test_interrupted_load_is_retried_without_loading_files_twice(
    spark, warehouse, tmp_path
):
    root = write_landing_files(
        tmp_path / "landing",
        {"pos/a.json": [VALID_LINE, VALID_LINE], "pos/bad.json": ["{"] * 101},
    )
    with inject_failure("write_batch", LOAD_LOG), pytest.raises(InjectedFailure):
        ingest_folder(warehouse, root, Run(), ONLY_POS)

    restarted = Warehouse(spark, warehouse.root)
    assert len(_get_file_outcomes(ingest_folder(restarted, root, Run(), ONLY_POS))) == 2
    assert not _get_file_outcomes(ingest_folder(restarted, root, Run(), ONLY_POS))

    # When both files are redelivered, only the one that previously failed is reprocessed.
    write_landing_files(
        tmp_path / "landing",
        {"pos/a.json": [VALID_LINE], "pos/bad.json": [VALID_LINE]},
        at(2),
    )
    report = ingest_folder(restarted, root, Run(), ONLY_POS)
    assert _get_file_outcomes(report) == {("pos/bad.json", "LOADED", 1, 0)}
    assert row_multiset(restarted.read(STG_POS), "file_path") == {
        "pos/a.json": 2,
        "pos/bad.json": 1,
    }
    assert restarted.read(BAD_LINES).count() == 101


def test_replayed_lines_are_scanned_once_across_all_feeds(spark, warehouse, caplog):
    files = {
        f"{folder}/a.json": [VALID_LINE] for folder in ("pos", "ecommerce", "other")
    }
    files["erp/a.csv"] = ["product_id", "P1"]
    ingest_lines(
        warehouse,
        _create_landing_lines_df(spark, files | {"crm/a.csv": ["customer_id", "C1"]}),
        Run(),
    )

    rows_read = spark.sparkContext.accumulator(0)
    report = ingest_lines(
        warehouse,
        with_read_counter(_create_landing_lines_df(spark, files), rows_read),
        Run(),
    )
    assert row_multiset(report, "file_path", "status") == {
        ("other/a.json", "SKIPPED"): 1
    }
    assert "landing folder crm is missing" in caplog.text
    assert "landing folder pos" not in caplog.text
    assert rows_read.value == 5


def test_landed_at_filter_for_pending_files_is_pushed_down(spark, warehouse, tmp_path):
    rows = [
        ("pos/old.json", 1, VALID_LINE, at(1)),
        ("pos/new.json", 1, VALID_LINE, at(2)),
    ]
    lines = read_table(
        spark, write_inputs(tmp_path / "in", landing_lines=rows), "landing_lines"
    )
    ingest_lines(
        warehouse, create_df(spark, "landing_lines", rows[:1]), Run(), ONLY_POS
    )
    with patch("tillhouse.plans.ingest.decode_feed", wraps=decode_feed) as decode_spy:
        ingest_lines(warehouse, lines, Run(), ONLY_POS)
    assert "GreaterThanOrEqual(landed_at," in get_physical_plan(
        decode_spy.call_args.args[0], "formatted"
    )


def test_pending_file_is_fully_loaded_regardless_of_line_landing_times(
    any_spark, tmp_path
):
    warehouse = Warehouse(any_spark, str(tmp_path / "warehouse"))
    landing_rows = []

    def ingest(*new_rows):
        landing_rows.extend(new_rows)
        lines = create_df(any_spark, "landing_lines", landing_rows)
        return _get_file_outcomes(ingest_lines(warehouse, lines, Run(), ONLY_POS))

    ingest(("pos/old.json", 1, VALID_LINE, at(2)), ("pos/again.json", 1, "", at(2)))
    assert ingest(
        *[("pos/slow.json", 1, VALID_LINE, at(1, microseconds=1))] * 2,
        ("pos/slow.json", 2, VALID_LINE, None),
        ("pos/slow.json", 3, None, at(3)),
        ("pos/again.json", 2, VALID_LINE, at(4, microseconds=1)),
        (None, 1, VALID_LINE, at(3)),
    ) == {("pos/slow.json", "LOADED", 3, 0), ("pos/again.json", "LOADED", 1, 0)}
    assert ingest(("pos/undated.json", 1, VALID_LINE, None)) == {
        ("pos/undated.json", "LOADED", 1, 0)
    }
    assert warehouse.read(STG_POS).count() == 6


def test_csv_schema_evolution_adds_columns_and_relaxes_nullability(spark, warehouse):
    header = "customer_id,first_name,last_name,email,loyalty_status,city,country,{}updated_at"
    row = "C1,Ana,Lee,ana@x.example,Gold,{},X,{}2026-02-01T00:00:00Z"
    first_batch = {"crm/1.csv": [header.format(""), row.format("Town", "")]}
    second_batch = {
        "crm/2.csv": [
            header.format("loyalty_points,pet,Email,line_no,"),
            row.format("", "5,cat,e,9,"),
        ],
        "crm/failed.csv": ["customer_id,from_failed_file", "C2,x", *["short"] * 101],
    }
    load_feed(
        warehouse, FEEDS["crm"], _create_landing_lines_df(spark, first_batch), Run()
    )
    assert "city" in warehouse.definition(STG_CUSTOMERS).required
    load_feed(
        warehouse, FEEDS["crm"], _create_landing_lines_df(spark, second_batch), Run()
    )

    definition = Warehouse(spark, warehouse.root).definition(STG_CUSTOMERS)
    added_columns = [
        "loyalty_points",
        "pet",
        column_name("Email"),
        column_name("line_no"),
    ]
    assert set(definition.columns) - set(STG_CUSTOMERS.columns) == set(added_columns)
    assert set(STG_CUSTOMERS.required) - set(definition.required) == {"city"}
    assert row_multiset(
        warehouse.read(STG_CUSTOMERS), "email", "line_no", *added_columns
    ) == {
        ("ana@x.example", 2, None, None, None, None): 1,
        ("ana@x.example", 2, 5, "cat", "e", "9"): 1,
    }


def test_all_or_nothing_load_leaves_table_unchanged_until_all_files_are_valid(
    spark, warehouse
):
    feed = dataclasses.replace(FEEDS["erp"], max_bad_lines=0)
    valid_lines = _create_landing_lines_df(
        spark, {"erp/a.csv": ["product_id,colour", "P1,red"]}
    )
    invalid_lines = _create_landing_lines_df(
        spark, {"erp/b.csv": ["product_id,price", "P2,free"]}
    )
    corrected_lines = _create_landing_lines_df(
        spark, {"erp/b.csv": ["product_id,price", "P2,0"]}, at(2)
    )

    for _ in range(2):
        result = load_feed(
            warehouse,
            feed,
            valid_lines.union(invalid_lines),
            Run(),
            all_or_nothing=True,
        )
        assert (result.failed_files, result.rows_loaded) == (1, 0)
        assert warehouse.read(STG_INVENTORY).count() == 0
        assert warehouse.definition(STG_INVENTORY) == STG_INVENTORY

    load_feed(
        warehouse, feed, valid_lines.union(corrected_lines), Run(), all_or_nothing=True
    )
    stored = row_multiset(warehouse.read(STG_INVENTORY), "product_id", "colour")
    assert stored == {("P1", "red"): 1, ("P2", None): 1}


def test_undeclared_feed_is_stored_with_inferred_types(spark, warehouse):
    lines = [
        '{"points": 1, "Points": 1, "day": "2026-02-03", "a.b `${c}`": true, "mixed": 1.50}',
        '{"points": 2, "Points": 2.5, "mixed": {"n": 1}, "": "x"}',
        "not json",
    ]
    load_undeclared_json(
        warehouse,
        "stg_points",
        _create_landing_lines_df(spark, {"points/a.json": lines}),
        Run(),
    )
    columns = map(column_name, ["points", "Points", "day", "a.b `${c}`", "mixed", ""])
    stored = warehouse.read_named("stg_points").orderBy("line_no").select(*columns)
    assert [tuple(row.values()) for row in records(stored)] == [
        (1, 1.0, feb_date(3), True, "1.50", None),
        (2, 2.5, None, None, '{"n":1}', "x"),
    ]
    assert row_multiset(warehouse.read(BAD_LINES), "line_no", "line_text") == {
        (3, "not json"): 1
    }


def test_new_csv_columns_are_preserved_regardless_of_name(spark, warehouse):
    names = ["opt_in?", "spend_$", "a:b", "x" * 129, "fields", ""]
    lines = _create_landing_lines_df(
        spark, {"erp/a.csv": [",".join(["product_id", *names]), "P1,1,2,3,4,5,6"]}
    )
    load_feed(warehouse, FEEDS["erp"], lines, Run())
    assert row_multiset(warehouse.read(STG_INVENTORY), *map(column_name, names)) == {
        tuple("123456"): 1
    }


def test_file_exceeding_column_limit_fails_without_affecting_others(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.plans.ingest.MAX_COLUMNS", 20)
    names = [f"c{n}" for n in range(21)]
    files = {
        "erp/wide.csv": [",".join(names)] * 2,
        "erp/sound.csv": ["product_id,c1", "P1,x"],
    }
    result = load_feed(
        warehouse, FEEDS["erp"], _create_landing_lines_df(spark, files), Run()
    )
    statuses = set(row_multiset(result.files, "file_path", "status"))
    assert statuses == {("erp/wide.csv", "FAILED"), ("erp/sound.csv", "LOADED")}
    assert row_multiset(warehouse.read(STG_INVENTORY), "c1") == {"x": 1}

    files = {
        "p/wide.json": [json.dumps(dict.fromkeys(names, 1))],
        "p/sound.json": ['{"c1": "x"}'],
    }
    load_undeclared_json(
        warehouse, "stg_points", _create_landing_lines_df(spark, files), Run()
    )
    assert row_multiset(warehouse.read_named("stg_points"), "c1") == {"x": 1}
    assert row_multiset(warehouse.read(LOAD_LOG, ["stg_points"]), "status") == {
        "FAILED": 1,
        "LOADED": 1,
    }


def test_very_long_unknown_json_key_is_ignored_but_must_be_valid(spark, warehouse):
    key = 'k\\u00e9\\"é' * 30_000
    value = "v" * 60_000
    lines = [
        f'{{"store_id": "{value}", "{key}{suffix}": 1, "quantity": 2}}'
        for suffix in ("", "\\x")
    ]
    result = load_feed(
        warehouse,
        FEEDS["pos"],
        _create_landing_lines_df(spark, {"pos/a.json": lines}),
        Run(),
    )
    assert result.bad_lines == 1
    assert row_multiset(warehouse.read(STG_POS), "line_no", "store_id", "quantity") == {
        (1, value, 2): 1
    }


def test_all_files_are_loaded_in_bounded_batches(warehouse, tmp_path):
    root = write_landing_files(
        tmp_path / "landing", {f"pos/{n}.json": [VALID_LINE] * n for n in range(4)}
    )
    report = ingest_folder(warehouse, root, Run(), ONLY_POS, files_per_load=2)
    assert sorted(row_multiset(report, "rows_loaded").elements()) == [0, 1, 2, 3]
    assert len(list_completed_batches(warehouse, STG_POS)) == 2


def test_new_json_key_logs_schema_drift_warning_and_loads_once_declared(
    spark, warehouse, caplog
):
    feed = configure_feeds(100)["pos"]
    line = '{"transaction_id": "T1", "cashier": "Kim"}'
    load_feed(
        warehouse,
        feed,
        _create_landing_lines_df(spark, {"pos/a.json": [VALID_LINE, line]}),
        Run(),
    )
    assert "schema drift, with unexpected fields ['cashier']" in caplog.text
    extended_feed = dataclasses.replace(
        feed, fields={**feed.fields, "cashier": "string"}
    )
    load_feed(
        warehouse,
        extended_feed,
        _create_landing_lines_df(spark, {"pos/b.json": [line]}),
        Run(),
    )
    assert row_multiset(Warehouse(spark, warehouse.root).read(STG_POS), "cashier") == {
        None: 2,
        "Kim": 1,
    }
    assert caplog.text.count("schema drift") == 1


def test_column_type_is_inferred_from_first_successfully_loaded_csv(spark, warehouse):
    files = {
        "erp/1.csv": ["Count,note", "1,"],
        "erp/2.csv": ["Count,day", *["many,soon"] * 101],
        "erp/3.csv": ["day,Count,Count", "2026-02-03,2,x", "2026-02-04,2.5,x"],
    }
    added_columns = load_undeclared_csv(
        warehouse, "stock", _create_landing_lines_df(spark, files), Run()
    )
    assert set(row_multiset(added_columns)) == {
        ("Count", "bigint", "erp/1.csv", 2, 0),
        ("note", "string", "erp/1.csv", 0, 2),
        ("day", "date", "erp/3.csv", 1, 1),
    }
    next_batch = _create_landing_lines_df(
        spark, files | {"erp/4.csv": ["day", "never", "2026-02-05"]}
    )
    assert load_undeclared_csv(warehouse, "stock", next_batch, Run()).isEmpty()
    stored = row_multiset(warehouse.read_named("stock"), column_name("Count"), "day")
    assert stored == {(1, None): 1, (2, feb_date(3)): 1, (None, feb_date(5)): 1}
