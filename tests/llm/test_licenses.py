"""Tests for exact matching of license phrases and fuzzy matching of license notices."""

from __future__ import annotations

import re

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    create_corpus_df,
    generate_text,
    write_corpus,
)
from tests.support import data_dir, get_physical_plan, records
from tillhouse.llm import queries_sql
from tillhouse.llm.licenses import find_licenses, create_template_df
from tillhouse.llm.queries import license_scan


def test_matches_reference_sql_on_edge_cases_and_adds_license_labels(spark, tmp_path):
    texts = [
        "cc by cc by CC-BY",
        "Licensed under CC BY-NC 4.0. ALL rights\nreserved",
        "acc by, cc bye, general public, all rights é reserved, cc\u00a0by",
        f"General Public License {generate_text(1, 3000)} all rights reserved",
        "Permission is hereby granted, entirely free of charge, to any person obtaining a copy "
        "of this software and associated files (the 'Software'), to deal in the Software without",
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*enumerate(texts), (0, texts[0]), *EDGE_CASE_ROWS]
    )
    result = license_scan(spark, corpus_dir).toArrow()
    assert_matches_sql(result, corpus_dir, queries_sql.LICENSE_KEY_PHRASES)
    labels = {row["doc_id"]: (row["labels"], row["score"]) for row in records(result)}
    assert labels[1] == ("cc-by,cc-by-nc,reserved", 1) and labels[2] == labels[900] == (
        "",
        0,
    )
    assert labels[4][0] == "mit" and 0.9 < labels[4][1] < 1


def test_sample_corpus_matches_reference_sql_without_python_udfs(spark):
    result_df = license_scan(spark, data_dir("sf0.001"))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, data_dir("sf0.001"), queries_sql.LICENSE_KEY_PHRASES)


def test_merges_nearby_alignment_diagonals_but_not_scattered_matches(crowded_spark):
    notice = [f"w{n}" for n in range(30)]
    doc_words = [
        ["x", *notice[:10], "new", "words", *notice[10:20], *notice[21:]],
        [*notice, *notice],
        [*notice[:15], *["filler"] * 20, *notice[15:]],
        [*notice[20:], *notice[10:20], *notice[:10]],
    ]
    docs = create_corpus_df(
        crowded_spark, "documents", enumerate(map(" ".join, doc_words))
    )
    templates = create_template_df(
        crowded_spark, [("own", " ".join(notice)), ("a", "?"), ("b", None)]
    )
    matches_by_doc = {
        row["doc_id"]: [
            (m["first_word"], m["end_word"], m["similarity"]) for m in row["matches"]
        ]
        for row in records(find_licenses(docs, templates))
    }
    assert matches_by_doc == {
        0: [(1, 32, 29 / 31)],
        1: [(0, 30, 1), (30, 60, 1)],
        2: [],
        3: [],
    }
