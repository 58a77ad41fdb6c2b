"""Tests for the quality classifier: FTRL updates, held-out accuracy and data leakage."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_corpus
from tests.support import row_multiset, data_dir, get_physical_plan, records
from tillhouse.llm.quality import FtrlLearner, TrainingConfig
from tillhouse.llm.queries import quality_classifier
from tillhouse.llm.sampling import hash_sample


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_ftrl_without_regularisation_matches_adagrad():
    config = TrainingConfig(l1=0, l2=0)
    rng = np.random.default_rng(0)
    learner = FtrlLearner(3, config)
    weights = np.zeros(3)
    squared_grad_sum = np.zeros(3)
    for features, label in zip(rng.normal(size=(50, 3)), rng.integers(2, size=50)):
        learner.learn(np.arange(3), features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_grad_sum += gradient**2
        weights -= config.alpha * gradient / (config.beta + np.sqrt(squared_grad_sum))
    assert learner.weights() == pytest.approx(weights)


def test_l1_keeps_weak_feature_weights_at_zero():
    learner = FtrlLearner(2, TrainingConfig(l1=0.1))
    learner.learn(np.arange(2), np.array([1.0, 0.01]), 1)
    assert learner.weights()[0] > 0 == learner.weights()[1]


def test_meets_per_class_recall_on_held_out_sample_documents(spark):
    corpus_dir = data_dir("sf0.01")
    labels = dict(
        row_multiset(
            pq.read_table(f"{corpus_dir}/labels.parquet"), "doc_id", "quality"
        ).keys()
    )
    scored_df = quality_classifier(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = records(scored_df)
    assert all(row["held_out"] == _is_held_out(row["doc_id"]) for row in rows)
    for label, min_recall in [(1, 0.98), (0, 0.85)]:
        predictions = [
            r["predicted"]
            for r in rows
            if r["held_out"] and labels.get(r["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_score_depends_only_on_text_and_training_labels(spark, tmp_path_factory):
    texts = [
        generate_text(n, 80).replace(" ", "### " if n % 2 else " ") for n in range(60)
    ]
    long_noisy_text = (
        f"{generate_text(0, 300)} {generate_text(99, 50_000).replace(' ', '### ')}"
    )
    rows = [
        *enumerate(texts),
        (100, texts[0], "xx", "elsewhere"),
        (101, long_noisy_text),
        *EDGE_CASE_ROWS,
    ]

    def compute_scores(flip_held_out, step):
        labels = [
            (n, (n + 1 + (flip_held_out and _is_held_out(n))) % 2) for n in range(60)
        ]
        labels += [labels[1], (2, None), (None, 1), (777, 0)]
        corpus_dir = tmp_path_factory.mktemp("corpus")
        write_corpus(corpus_dir, documents=rows[::step], labels=labels[::step])
        return row_multiset(
            quality_classifier(spark, str(corpus_dir)), "doc_id", "score"
        )

    baseline = compute_scores(flip_held_out=False, step=1)
    assert baseline == compute_scores(
        flip_held_out=True, step=-1
    ) and baseline.total() == len(rows)
    scores = dict(baseline.keys())
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[0] == scores[100] > 0.9
        and scores[1] < 0.1
        and scores[900] == scores[901]
    )
    assert scores[101] < 0.3


def test_hash_sample_is_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(5000)
    sample = row_multiset(hash_sample(df, 50))
    assert len(sample) == 50 and sample == row_multiset(
        hash_sample(df.union(df).repartition(3), 50)
    )
