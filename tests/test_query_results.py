"""Test that every query with a SQL equivalent matches its DuckDB reference result."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.awkward_data import generate_edge_case_inputs
from tests.support import assert_same_rows, data_dir, run_sql, write_inputs

# Columns the reference SQL cannot reproduce: run-specific IDs, timestamps and error messages.
RUN_CONSTANT_COLUMNS = {
    *("cleansed_at", "quarantined_at", "latest_occurrence"),
    *("loaded_at", "run_id", "check_timestamp"),
}
IGNORED_COLUMNS = {"audit_id", "error", "error_details"}


def _queries_with_sql() -> dict:
    queries = {}
    for (
        module_name
    ) in "jobs ingestion cleansing dimensions facts quality reports streams".split():
        module = importlib.import_module(f"tillhouse.queries.{module_name}")
        statements = vars(
            importlib.import_module(f"tillhouse.queries.{module_name}_sql")
        )
        for name, query in vars(module).items():
            is_public_definition = (
                getattr(query, "__module__", None) == module.__name__ and name[0] != "_"
            )
            if is_public_definition and query.__annotations__["return"] == "DataFrame":
                queries[name] = query, statements[name.upper()]
    return queries


QUERIES = _queries_with_sql()


def _build_test_cases() -> list:
    """Build a test case for each combination of dataset and query.

    By default, all queries run on edge-case data, and end-to-end jobs also run on empty
    inputs and with the ``crowded_spark`` session. Other cases are marked ``exhaustive``.
    """
    jobs = {"daily_run", "warehouse_build", "warehouse_refresh", "warehouse_repair"}
    defaults_by_dataset = {
        "awkward": QUERIES,
        "sf0.01": (),
        "awkward-crowded": jobs,
        "empty": jobs,
    }
    return [
        pytest.param(
            dataset,
            name,
            marks=() if name in default_queries else pytest.mark.exhaustive,
        )
        for dataset, default_queries in defaults_by_dataset.items()
        for name in QUERIES
    ]


@pytest.fixture(scope="module")
def results(request, spark, crowded_spark, tmp_path_factory):
    """Run the selected cases concurrently and yield (input directory, result) futures by case."""

    @cache
    def prepare_input_dir(dataset):
        if dataset.startswith("sf"):
            return data_dir(dataset)
        rows_by_table = (
            {} if dataset == "empty" else generate_edge_case_inputs(seed=len(dataset))
        )
        return write_inputs(tmp_path_factory.mktemp("inputs"), **rows_by_table)

    def run_query(dataset, name, input_dir):
        session = crowded_spark if dataset.endswith("crowded") else spark
        return input_dir, QUERIES[name][0](session, input_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        cases = [(params["inputs"], params["name"]) for params in selected_params]
        yield {
            case: pool.submit(run_query, *case, prepare_input_dir(case[0]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("inputs", "name"), _build_test_cases())
def test_query_matches_reference_sql(results, inputs, name):
    input_dir, actual = results[inputs, name].result()
    expected = run_sql(input_dir, QUERIES[name][1])
    for column in RUN_CONSTANT_COLUMNS & set(actual.column_names):
        assert actual[column].null_count == 0
        assert len(actual[column].unique()) <= 1
    comparable_columns = [
        c
        for c in actual.column_names
        if c not in RUN_CONSTANT_COLUMNS | IGNORED_COLUMNS
    ]
    assert_same_rows(actual.select(comparable_columns), expected)
