"""Tests for benchmark decontamination: whole-word matching, hit counts and span offsets."""

from __future__ import annotations

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    create_corpus_df,
    generate_text,
    write_corpus,
)
from tests.support import row_multiset, data_dir, create_df, get_physical_plan, records
from tillhouse.llm import queries_sql
from tillhouse.llm.decontamination import Benchmark, find_contamination
from tillhouse.llm.queries import benchmark_decontamination


def test_matches_reference_sql_on_edge_cases(spark, tmp_path):
    item_words = generate_text(1, 30).split()
    ngram = " ".join(item_words[5:18])
    benchmark = [
        *[(2, " ".join(item_words))] * 2,
        *[
            (10, ngram),
            (3, "Two, words"),
            (None, "nameless"),
            (4, "?!"),
            (5, None),
            (6, "la la"),
        ],
    ]
    texts = [
        f"{generate_text(2, 247)} {ngram}",
        f"{generate_text(2, 248)} {ngram}",
        " ".join(item_words[5:17]),
        f"x{ngram}",
        ";\n".join(item_words).replace("a", "A"),
        *(
            "TWO words two wordsmiths",
            "nameless",
            "la la la",
            f"{generate_text(3, 3000)} {ngram}",
        ),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*enumerate(texts), *EDGE_CASE_ROWS], benchmark=benchmark
    )
    result = benchmark_decontamination(spark, corpus_dir).toArrow()
    assert_matches_sql(result, corpus_dir, queries_sql.BENCHMARK_DECONTAMINATION)
    actual = set(row_multiset(result, "doc_id", "n_hit", "n_items", "contaminated"))
    assert actual > {
        (0, 13, 2, True),
        (1, 13, 2, False),
        (3, 0, 0, False),
        (6, 1, 0, True),
    }


def test_sample_corpus_matches_reference_sql_without_shuffle(spark):
    result_df = benchmark_decontamination(spark, data_dir("sf0.001"))
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_matches_sql(
        result_df, data_dir("sf0.001"), queries_sql.BENCHMARK_DECONTAMINATION
    )


def test_spans_merge_across_automata_and_use_original_text_offsets(spark):
    items = [(1, "what is café au lait", "lait means milk"), (2, None, "the end")]
    items = create_df(spark, "item_id bigint, question string, answer string", items)
    benchmark = Benchmark(items, ("question", "answer"), bytes_per_automaton=20)
    text = "🙂 Ünd: WHAT  is\ncafé--au lait, means MILK? So… The End"
    docs = create_corpus_df(spark, "documents", [(1, text)])
    [result] = records(find_contamination(docs, benchmark))
    passages = [text[span["start"] : span["end"]] for span in result["spans"]]
    assert passages == ["WHAT  is\ncafé--au lait, means MILK", "The End"]
    assert (result["n_hit"], result["item_ids"]) == (9, ["1", "2"])


def test_large_benchmark_with_disjoint_items_needs_no_join(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(13))) for n in range(10_000)]
    rows = [*items, (-1, items[0][1].replace("w0x6", "w1x6"))]
    benchmark = Benchmark(create_corpus_df(spark, "benchmark", items))
    result_df = find_contamination(
        create_corpus_df(spark, "documents", rows), benchmark
    )
    assert "Join" not in get_physical_plan(result_df)
    item_ids_by_doc = {row["doc_id"]: row["item_ids"] for row in records(result_df)}
    assert item_ids_by_doc == {n: [str(n)] for n, _ in items} | {-1: []}


def test_sharded_automata_match_single_automaton_when_last_shard_has_no_hits(spark):
    doc_words = [[f"w{n}x{i}" for i in range(16)] for n in range(20)]
    # Two of each document's three overlapping passages share an item id.
    items = [
        (2 * n + start % 2, " ".join(words[start : start + 14]))
        for n, words in enumerate(doc_words)
        for start in range(3)
    ]
    items = create_corpus_df(spark, "benchmark", items)
    docs = create_corpus_df(spark, "documents", enumerate(map(" ".join, doc_words)))
    unsharded_rows, sharded_rows = (
        sorted(
            records(find_contamination(docs, benchmark)), key=lambda row: row["doc_id"]
        )
        for benchmark in (Benchmark(items), Benchmark(items, bytes_per_automaton=1300))
    )
    assert sharded_rows == unsharded_rows
    assert {(row["n_hit"], len(row["item_ids"])) for row in sharded_rows} == {(16, 2)}
