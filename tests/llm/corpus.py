"""Helpers for building small test corpora. All texts, ids and addresses are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows
from tillhouse.llm.columns import WORD_PATTERN

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Ids and texts that every operator must handle: nulls, duplicates and texts without words.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, "?! --"),
    (904, "İstanbul K\u212a ß 梦 🙂 ▁ \x00 a\u00a0b"),
    (905, "a row that comes twice"),
    (905, "a row that comes twice"),
    (905, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ös".split()


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Omitted trailing columns are null."""
    row_dicts = [dict(zip(SCHEMAS[table_name], row)) for row in rows]
    return pa.Table.from_pylist(row_dicts, pa.schema(SCHEMAS[table_name]))


def create_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the named corpus schema; see ``table``."""
    return spark.createDataFrame(table(table_name, rows))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path.

    Omitted tables are written empty. Extra columns are added to test for column name collisions.
    """
    for table_name in SCHEMAS:
        arrow_table = table(table_name, tables.get(table_name, []))
        for col_name in (
            "row",
            "key",
            "node",
            "words",
            "matches",
            "Scan",
            "turn",
            "host",
            "x",
        ):
            arrow_table = arrow_table.append_column(
                col_name, pa.array([col_name] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


def assert_matches_sql(result: DataFrame | pa.Table, corpus_dir: str, sql: str) -> None:
    """Assert that ``result`` matches a DuckDB query on the columns the query returns."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in SCHEMAS:
            view_sql = f"SELECT {', '.join(SCHEMAS[table_name])} FROM '{corpus_dir}/{table_name}.parquet'"
            connection.execute(f"CREATE VIEW {table_name} AS {view_sql}")
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result.select(expected.column_names), expected)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words. Different seeds give almost no n-gram overlap."""
    rng = Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def min_component_ids(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return, for each node, the minimum node id in its connected component."""
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids
