"""End-to-end pipeline tests, plus empty-input tests for every query."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import row_multiset, records
from tillhouse.llm import queries
from tillhouse.sources.scratch import materialize

QUERIES = [
    corpus_pipeline.run,
    queries.minhash_near_dedup,
    queries.benchmark_decontamination,
    queries.quality_classifier,
    queries.secret_scan,
    queries.sentencepiece_nbest,
    queries.license_scan,
    queries.url_filter,
    queries.suffix_array_dedup,
    queries.embedding_near_dedup,
    queries.warc_round_trip,
]


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {
        n: generate_text(n, 120).replace(" ", "### " if n % 4 == 0 else " ")
        for n in range(60)
    }
    labels = [(n, int(n % 4 > 0)) for n in texts]
    benchmark_text = generate_text(500, 20)
    # The token is a fake test credential.
    secret_template = f'{generate_text(503, 120)} token = "{{}}"'
    texts |= {
        100: texts[1],
        101: replace_random_words(texts[2], 1, 1),
        102: f"{generate_text(501, 100)} {benchmark_text}",
        103: secret_template.format("0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"),
        104: generate_text(0, 120),
    }
    rows = [*texts.items(), (3, texts[3])]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    encoded = records(corpus_pipeline.run(spark, corpus_dir))
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    decoded = sorted((row["doc_id"], tokenizer.decode(row["ids"])) for row in encoded)
    # Document 104 is kept because its low-quality near-duplicate is dropped before deduplication.
    high_quality_rows = [(n, texts[n]) for n, quality in labels if quality]
    assert decoded == [
        *high_quality_rows,
        (103, secret_template.format("[SECRET]")),
        (104, texts[104]),
    ]


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=EDGE_CASE_ROWS)
    input_df = docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
    expected_rows = set(EDGE_CASE_ROWS) - {(901, ""), (None, None)}
    assert row_multiset(docs, "doc_id", "text") == dict.fromkeys(expected_rows, 1)
    extra_cols = input_df.columns[5:]
    assert set(row_multiset(docs, *extra_cols)) == {tuple(extra_cols)}
    assert row_multiset(corpus_pipeline.tokenize(spark, docs, corpus_dir), "exact") == {
        True: len(expected_rows)
    }


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    with ThreadPoolExecutor(4) as pool:
        yield {
            q: pool.submit(lambda query: records(query(spark, corpus_dir)), q)
            for q in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(on_empty_tables, query):
    assert on_empty_tables[query].result() == []
