"""End-to-end job tests: retries, the quality gate, the audit table and the CLI."""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import generate_edge_case_inputs
from tests.support import (
    InjectedFailure,
    create_arrow_table,
    assert_same_rows,
    at,
    row_multiset,
    with_read_counter,
    data_dir,
    export,
    list_data_files,
    create_df,
    write_landing_files,
    feb_date,
    records,
    run_sql,
    inject_failure,
    fact_sale,
    till_event,
    customer_version,
    web_order,
    write_inputs,
)
from tillhouse import tables
from tillhouse.cli import main
from tillhouse.operators.integrity import count_faulty
from tillhouse.plans import audit
from tillhouse.plans.build import STAR_TABLES, Staged, WouldLoseRows, build_warehouse
from tillhouse.plans.daily import run_daily
from tillhouse.plans.ingest import ingest_folder
from tillhouse.plans.publish import export_facts, publish_reports
from tillhouse.plans.refresh import adopt
from tillhouse.plans.runs import Run, StepFailed, run_steps
from tillhouse.plans.validate import Check, QualityGateFailed, validate_warehouse
from tillhouse.queries import ingestion_sql, jobs_sql
from tillhouse.sources.datasets import read_table
from tillhouse.sources.warehouse import Warehouse


def _pos_json_line(**overrides) -> str:
    event = till_event(**overrides)
    event["timestamp"] = event.pop("event_timestamp")
    return json.dumps(event, default=str)


def _import_prior_tables(warehouse, facts, versions):
    spark = warehouse.spark
    adopt(
        warehouse,
        create_df(spark, "prior_facts", facts),
        create_df(spark, "prior_customers", versions),
    )


def _create_edge_case_feeds(spark):
    pos_events = [
        till_event(),
        till_event(transaction_id=None),
        till_event(customer_id=None),
    ]
    return [
        create_df(spark, "pos_events", pos_events * 2),
        create_df(
            spark, "ecommerce_orders", [web_order(order_id=i) for i in ("T1", "", None)]
        ),
        create_df(spark, "crm_customers", [export(1, "Gold"), export(None, None)] * 2),
        create_df(spark, "erp_inventory", [{"product_id": "P1"}, {"product_id": None}]),
    ]


def test_run_steps_retries_three_times_and_skips_completed_steps(warehouse):
    calls, run = Counter(), Run()

    def run_step(name, failure_count):
        calls[name] += 1
        if calls[name] <= failure_count:
            raise InjectedFailure

    steps = {
        name: partial(run_step, name, n)
        for name, n in {"fine": 0, "shaky": 3, "bad": 4}.items()
    }
    with pytest.raises(StepFailed, match="step bad"):
        run_steps(warehouse, run, steps)
    assert calls == {"fine": 1, "shaky": 4, "bad": 4}
    run_steps(warehouse, run, steps)
    assert calls == {"fine": 1, "shaky": 4, "bad": 5}


def test_build_stops_on_failure_and_resumes_without_rerunning_completed_steps(
    spark, warehouse
):
    staged = Staged(
        create_df(spark, "pos_events", [till_event()]),
        create_df(spark, "ecommerce_orders", []),
        create_df(spark, "crm_customers", [export(1, "Gold")]),
        create_df(spark, "erp_inventory", []),
    )
    run = Run(retries=0)
    with inject_failure("replace", tables.DIM_CUSTOMERS), pytest.raises(StepFailed):
        build_warehouse(warehouse, staged, run)
    assert not warehouse.is_written(tables.FACT)
    clean_pos_files = list_data_files(warehouse, tables.CLEAN_POS)

    with inject_failure("keep_readable", tables.FACT), pytest.raises(
        StepFailed, match="build-fact"
    ):
        build_warehouse(warehouse, staged, run)
    assert (
        list_data_files(warehouse, tables.FACT)
        and warehouse.read(tables.FACT).isEmpty()
    )

    build_warehouse(warehouse, staged, run)
    assert list_data_files(warehouse, tables.CLEAN_POS) == clean_pos_files
    initial_facts = row_multiset(warehouse.read(tables.FACT))
    build_warehouse(warehouse, staged, Run())
    assert (
        len(initial_facts) == 1
        and row_multiset(warehouse.read(tables.FACT)) == initial_facts
    )


def test_resumed_build_does_not_read_feeds_of_completed_steps(
    spark, warehouse, tmp_path
):
    feeds = _create_edge_case_feeds(spark)
    run = Run(retries=0)
    rows_read = spark.sparkContext.accumulator(0)
    with inject_failure("replace", tables.FACT), pytest.raises(StepFailed):
        build_warehouse(warehouse, Staged(*feeds), run)
    build_warehouse(
        warehouse, Staged(*(with_read_counter(feed, rows_read) for feed in feeds)), run
    )

    baseline = Warehouse(spark, str(tmp_path / "undisturbed"))
    build_warehouse(baseline, Staged(*feeds), run)
    for table in (*STAR_TABLES, tables.SALES_WITHOUT_ID):
        assert_same_rows(warehouse.read(table), baseline.read(table))
    assert rows_read.value == 0


def test_partial_initial_fact_write_is_overwritten_without_staging(spark, warehouse):
    staged = Staged(*_create_edge_case_feeds(spark))
    run = Run(retries=0)
    with inject_failure("keep_readable", tables.FACT), pytest.raises(StepFailed):
        build_warehouse(warehouse, staged, run)
    with inject_failure("rewriting", tables.FACT):
        build_warehouse(warehouse, staged, run)
    assert row_multiset(warehouse.read(tables.FACT), "transaction_id") == {
        "T1": 1,
        "": 1,
    }


def test_resumed_build_checks_pending_steps_for_data_loss(spark, warehouse):
    staged = Staged(*_create_edge_case_feeds(spark))
    run = Run(retries=0)
    with inject_failure("replace", tables.CLEAN_ORDERS), pytest.raises(StepFailed):
        build_warehouse(warehouse, staged, run)
    warehouse.replace(
        tables.FACT, create_df(spark, "prior_facts", [fact_sale("ADOPTED", 1)])
    )
    warehouse.replace(
        tables.CLEAN_ORDERS, create_df(spark, "ecommerce_orders", [web_order()])
    )
    with pytest.raises(WouldLoseRows, match="of fact_transactions, clean_ecommerce$"):
        build_warehouse(warehouse, staged, run)


def test_quality_gate_runs_and_audits_all_checks_before_failing(warehouse):
    facts = [
        *[fact_sale("T1", 1)] * 3,
        fact_sale("T2", 1, customer_sk=None),
        fact_sale("T3", 1, customer_sk=-1, total_amount=None, created_at=None),
    ]
    _import_prior_tables(
        warehouse, facts, [customer_version(1, 5, 4), customer_version(2, 5, 5)]
    )
    broken_check = Check(
        "broken", ["no_such_table"], partial(count_faulty, fault="true")
    )
    first_run, second_run = Run(), Run()
    for run in (first_run, first_run, second_run):
        with pytest.raises(QualityGateFailed):
            validate_warehouse(warehouse, run, [broken_check])

    entries = audit.read_run_entries(warehouse, first_run)
    assert sorted(
        row_multiset(entries, "check_name", "status", "records_failed").elements()
    ) == [
        ("broken", "FAIL", None),
        ("critical_nulls", "FAIL", 1),
        ("customer_foreign_key", "FAIL", 2),
        ("scd_interval", "FAIL", 1),
        ("unique_customer_key", "PASS", 0),
        ("unique_transaction_id", "FAIL", 1),
        ("unknown_customer", "WARNING", 1),
    ]
    assert all(
        (e["error_details"] is None) == (e["status"] == "PASS")
        for e in records(entries)
    )
    assert (
        list(row_multiset(warehouse.read(tables.AUDIT), "audit_id").values())
        == [1] * 14
    )


def test_exit_code_reflects_check_results(spark, warehouse):
    command = ["validate", "--warehouse", warehouse.root]
    _import_prior_tables(
        warehouse, [fact_sale("T1", 1)], [customer_version(1, 1, None)]
    )
    assert main(command, spark) == main(["verify", *command[1:]], spark) == 0
    _import_prior_tables(warehouse, [fact_sale("T1", 1)], [])
    assert main(command, spark) == 1


def test_daily_runs_match_full_build_and_retain_data_after_purge(
    spark, warehouse, tmp_path
):
    def run_cli(*command):
        assert (
            main(["--retries=0", *command, "--warehouse", warehouse.root], spark) == 0
        )

    def write_daily_files(day, pos_lines, crm_lines, inventory_lines):
        files = {
            f"pos/{day}.json": pos_lines,
            f"crm/{day}.csv": ["customer_id,loyalty_status,updated_at", *crm_lines],
            f"erp/{day}.csv": ["product_id,price,last_updated", *inventory_lines],
        }
        return write_landing_files(tmp_path / "landing", files, at(day))

    invalid_line = _pos_json_line(transaction_id="T3", quantity=0)
    pos_lines = [_pos_json_line(), _pos_json_line(transaction_id="T2"), invalid_line]
    run_cli(
        "daily",
        "--landing",
        write_daily_files(
            11, [*pos_lines, "{"], [f"C1,Silver,{at(1)}"], [f"P1,2,{at(9)}"]
        ),
    )
    correction = _pos_json_line(transaction_id="T2", transaction_date=feb_date(9))
    landing_dir = write_daily_files(
        12, [correction], [f"C1,Gold,{at(5)}"], [f"P1,1,{at(8)}", f"P2,3,{at(8)}"]
    )
    run_cli("daily", "--landing", landing_dir)

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    build_warehouse(rebuilt, Staged.in_warehouse(warehouse), Run())
    for table in (tables.FACT, tables.DIM_CUSTOMERS, tables.DIM_PRODUCTS):
        assert_same_rows(
            *(w.read(table).drop("loaded_at") for w in (warehouse, rebuilt))
        )
    facts = row_multiset(
        warehouse.read(tables.FACT), "transaction_date", "customer_valid_from"
    )
    assert facts == {(feb_date(10), at(5)): 1, (feb_date(9), at(5)): 1}
    audit_counts = row_multiset(warehouse.read(tables.AUDIT), "check_category")
    assert audit_counts == {"INGESTION": 8, "TRANSFORMATION": 4, "VALIDATION": 12}

    fix = dict(
        fix_id=1, source_system="pos", record_id="T3", quantity=1, fixed_at=at(13)
    )
    pq.write_table(
        create_arrow_table("quarantine_fixes", [fix]), tmp_path / "fixes.parquet"
    )
    run_cli(f"--today={feb_date(28)}", "purge")
    run_cli("replay", "--fixes", str(tmp_path / "fixes.parquet"))
    customer_files = list_data_files(warehouse, tables.DIM_CUSTOMERS)
    run_cli("daily", "--landing", landing_dir)
    assert warehouse.read(tables.STG_POS).count() == 0
    assert row_multiset(warehouse.read(tables.FACT), "transaction_id") == {
        "T1": 1,
        "T2": 1,
        "T3": 1,
    }
    assert list_data_files(warehouse, tables.DIM_CUSTOMERS) == customer_files
    assert row_multiset(warehouse.read(tables.DAILY_SALES)) == {
        (feb_date(9), 5.0, 1): 1,
        (feb_date(10), 10.0, 2): 1,
    }
    with pytest.raises(WouldLoseRows, match="fact_transactions"):
        build_warehouse(warehouse, Staged.in_warehouse(warehouse), Run())
    assert list_data_files(warehouse, tables.DIM_CUSTOMERS) == customer_files


def test_daily_runs_recover_from_failure_after_first_write_to_each_table(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = write_inputs(tmp_path / "inputs", **generate_edge_case_inputs(seed=5))
    lines_df = read_table(spark, input_dir, "landing_lines")
    original_write = Warehouse._write
    failed_tables = set()

    def write_then_fail_once(self, table, *args, **kwargs):
        original_write(self, table, *args, **kwargs)
        if table.name not in failed_tables:
            failed_tables.add(table.name)
            raise InjectedFailure

    monkeypatch.setattr(Warehouse, "_write", write_then_fail_once)
    for input_df in (lines_df.filter("file_path RLIKE '[a1][.]'"), lines_df):
        failed_tables.clear()
        run_daily(warehouse, input_df, Run())
        assert failed_tables >= {
            tables.FACT.name,
            tables.DIM_CUSTOMERS.name,
            tables.LOAD_LOG.name,
        }

    for table, statement in [
        (tables.FACT, jobs_sql.DAILY_RUN),
        (tables.STG_POS, ingestion_sql.LOAD_POS_JSON),
        (tables.LOAD_LOG, f"{ingestion_sql.INGEST_FEEDS} WHERE status <> 'SKIPPED'"),
    ]:
        expected = run_sql(input_dir, statement)
        assert_same_rows(warehouse.read(table).select(*expected.column_names), expected)


def test_export_overwrites_previous_export(spark, tmp_path):
    destination = tmp_path / "outbox"
    export_facts(
        create_df(spark, "prior_facts", [fact_sale("OLD", 1)]), str(destination)
    )
    sales = [fact_sale("T1", None, created_at=at(1, microseconds=1))] * 2
    export_facts(create_df(spark, "prior_facts", sales), str(destination))
    export_dir = destination / "fact_transactions"
    assert_same_rows(
        pq.read_table(export_dir), create_arrow_table("prior_facts", sales)
    )
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in export_dir.glob("*.parquet")
    ]
    assert {row_group.column(0).compression for row_group in row_groups} == {"SNAPPY"}


def test_publish_overwrites_previous_reports(spark, warehouse):
    profiles_df = create_df(spark, "customer_profiles", [("C1", "X", "Gold", True)])
    for amount in (50.0, 150.0):
        sale = ("T1", "C1", "P1", feb_date(1), 1, amount, False, at(1))
        sales_df = create_df(spark, "sale_transactions", [sale, sale])
        totals = publish_reports(warehouse, sales_df, profiles_df, 2026)
    assert row_multiset(totals, "row_count", "control_total") == {
        (1, 150.0): 4,
        (1, 1.0): 1,
    }


def test_cli_runs_pipeline_on_imported_warehouse(spark, warehouse, tmp_path, capsys):
    def run_cli(*command):
        assert (
            main(["--retries=0", *command, "--warehouse", warehouse.root], spark) == 0
        )
        return capsys.readouterr().out

    input_dir = write_inputs(
        tmp_path / "inputs",
        prior_facts=[fact_sale("T0", 1)],
        prior_customers=[customer_version(1, 1, None)],
        pos_messages=[(1, at(13), _pos_json_line(transaction_id="T3"))],
    )
    facts_path, customers_path = (
        f"{input_dir}/prior_{name}.parquet" for name in ("facts", "customers")
    )
    run_cli("adopt", "--facts", facts_path, "--customers", customers_path)
    files = {
        "pos/1.json": [_pos_json_line()],
        "pos/torn.json": [_pos_json_line(transaction_id="X"), "{"],
    }
    landing_dir = write_landing_files(tmp_path / "landing", files, at(11))
    assert "FAILED" in run_cli("ingest", "--landing", landing_dir, "--max-bad-lines=0")
    assert "pos/torn.json" in run_cli("errors")
    run_cli("refresh")
    write_landing_files(
        tmp_path / "landing",
        {"pos/2.json": [_pos_json_line(transaction_id="T2")]},
        at(12),
    )
    run_cli("ingest", "--landing", landing_dir)
    run_cli("backfill")
    run_cli("stream", "fact-upsert", "--data", input_dir)
    run_cli("summarize")
    assert row_multiset(warehouse.read(tables.DAILY_SALES)) == {
        (feb_date(1), 2.0, 1): 1,
        (feb_date(10), 15.0, 3): 1,
    }
    assert "freshness_hours" in run_cli("health")


def test_refresh_preserves_imported_replayed_and_purged_rows(
    spark, warehouse, tmp_path, capsys
):
    def run_cli(*command, exit_code=0):
        argv = [
            "--retries=0",
            f"--today={feb_date(20)}",
            *command,
            "--warehouse",
            warehouse.root,
        ]
        assert main(argv, spark.newSession()) == exit_code
        return capsys.readouterr().out

    _import_prior_tables(
        warehouse,
        [fact_sale("T0", 1)],
        [customer_version(1, 1, 3), customer_version(2, 3, None, city="Rome")],
    )
    pos_lines = [
        _pos_json_line(transaction_id="FIXED", quantity=0),
        _pos_json_line(transaction_id="REJECTED", store_id=""),
        _pos_json_line(transaction_id="STRANGER", customer_id="C9"),
        _pos_json_line(transaction_id=None),
    ]
    crm_lines = ["customer_id,loyalty_status,updated_at", f"C1,Gold,{at(5)}"]
    landing_dir = write_landing_files(
        tmp_path / "landing", {"pos/1.json": pos_lines, "crm/1.csv": crm_lines}, at(11)
    )
    fix = dict(
        fix_id=1, source_system="pos", record_id="FIXED", quantity=1, fixed_at=at(13)
    )
    pq.write_table(
        create_arrow_table("quarantine_fixes", [fix]), tmp_path / "fixes.parquet"
    )
    run_cli("ingest", "--landing", landing_dir)
    run_cli("purge")
    run_cli("refresh")
    run_cli("replay", "--fixes", str(tmp_path / "fixes.parquet"))
    for command in ("purge", "refresh", "validate"):
        run_cli(command)

    assert set(row_multiset(warehouse.read(tables.FACT), "transaction_id")) == {
        "T0",
        "FIXED",
        "STRANGER",
    }
    assert row_multiset(warehouse.read(tables.QUARANTINE_POS), "transaction_id") == {
        "REJECTED": 1
    }
    assert warehouse.read(tables.SALES_WITHOUT_ID).count() == 1
    assert row_multiset(warehouse.read(tables.DAILY_SALES)) == {
        (feb_date(1), 2.0, 1): 1,
        (feb_date(10), 10.0, 2): 1,
    }
    assert re.findall("Bronze|Gold", run_cli("history", "C1")) == [
        "Bronze",
        "Bronze",
        "Gold",
    ]
    assert "EMPTY_STORE_ID" in run_cli("quarantine")
    assert re.search(r"rows *\|fact_transactions *\|3 ", run_cli("verify"))
    warehouse.replace(
        tables.FACT, warehouse.read(tables.FACT).filter("transaction_id != 'FIXED'")
    )
    run_cli("verify", exit_code=1)


def test_failed_file_is_audited_once_across_runs(spark, warehouse, tmp_path, caplog):
    files = {
        "pos/a.json": [_pos_json_line(quantity=0)],
        "pos/torn.json": ["{"] * 101,
        "x/y.txt": ["z"],
    }
    landing_dir = write_landing_files(tmp_path / "landing", files)
    ingest_folder(warehouse, landing_dir, Run())
    with inject_failure("write_batch", tables.AUDIT), pytest.raises(StepFailed):
        run_daily(warehouse, landing_dir, Run(retries=0))
    with inject_failure("batches", tables.CLEAN_POS), pytest.raises(StepFailed):
        run_daily(warehouse, landing_dir, Run(retries=0))
    run_daily(warehouse, landing_dir, Run())

    trend_df = audit.audit_trend(warehouse.read(tables.AUDIT)).filter(
        "table_name LIKE 'stg_pos%'"
    )
    actual = row_multiset(
        trend_df, "run_no", "check_name", "status", "records_total", "records_failed"
    )
    assert actual == {
        (1, "load", "FAIL", 102, 101): 1,
        (1, "cleanse", "WARNING", 1, 1): 1,
    }
    assert "skipped 1 files" in caplog.text


def test_cli_runs_query_by_name(spark, tmp_path):
    output_dir = str(tmp_path / "top")
    command = [
        "query",
        "reports.top_products",
        "--data",
        data_dir("sf0.001"),
        "--output",
        output_dir,
    ]
    assert main(command, spark) == 0
    assert spark.read.parquet(output_dir).count() == 5
    with pytest.raises(SystemExit):
        main(["query", "reports.nothing", "--data", "anywhere"], spark)
