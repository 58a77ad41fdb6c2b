"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). L1
regularisation leaves most weights at exactly zero. Shards of the training sample are fitted in
parallel and their weights averaged. Scoring is one sparse dot product per row and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    IS_WORD_BYTE,
    RangeHasher,
    flatten_to_bytes,
    mix64,
    offsets_to_segment_ids,
    iter_text_slices,
    token_spans,
)
from tillhouse.llm.sampling import hash_sample
from tillhouse.sources.scratch import materialize, scratch_scope

FEATURE_BITS = 20

_NUM_FEATURES = 1 << FEATURE_BITS
_SHARD_BYTES = 16 << 20
# Upweight word shapes; otherwise the model overfits rare words in a small sample first.
_SHAPE_WEIGHT = 4
# Tokens are case-sensitive and include punctuation runs: both help separate junk from prose.
_BYTE_KINDS = np.where(
    IS_WORD_BYTE, 1, np.where(np.arange(256) > ord(" "), 2, 0)
).astype(np.uint8)
# A word's shape comes from its first and last bytes, unless it repeats the previous word.
_SHAPE_TABLE = bytes.maketrans(
    (ascii_letters + digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)
_BYTE_SHAPES = np.array([*_SHAPE_TABLE[:128], *b"a" * 128], np.uint64)


@dataclass(frozen=True)
class TrainingConfig:
    """Standard FTRL hyperparameters, plus ``max_rows`` to cap the number of sampled labels."""

    max_rows: int = 20_000
    epochs: int = 8
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1, using only the full text. Null is treated as empty."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = RangeHasher()
            for texts in iter_text_slices(batches):
                rows, features, values = extract_sparse_features(texts, hasher)
                margins = np.bincount(
                    rows, broadcast_weights.value[features] * values, len(texts)
                )
                yield pa.array(_sigmoid(margins))

        return quality_score(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``docs``, joined on ``doc_id``.

    The ``max_rows`` labels with the lowest hashes are sampled, so the model does not depend on row
    order or partitioning. Rows are deduplicated, conflicting labels are both kept, and labels with
    a null id or quality are ignored. With no labelled text, every score is 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    sampled_labels = hash_sample(
        valid_labels.selectExpr("doc_id", "double(quality) quality"), config.max_rows
    )
    train_df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    train_df = train_df.select(
        xxhash64("doc_id", "text", "quality").alias("turn"), "text", "quality"
    )
    with scratch_scope():
        train_df = materialize(train_df.distinct())
        total_bytes = train_df.agg(F.sum(octet_length("text"))).first()[0] or 1
        n_shards = math.ceil(total_bytes / _SHARD_BYTES)
        avg_weights = (
            train_df.withColumn("shard", pmod("turn", lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _fit_shard(shard, config), "feature long, weight double"
            )
            .groupBy("feature")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
        )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(weights)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return docs.filter(model.score(docs.sparkSession, col("text")) >= threshold)


def extract_sparse_features(
    texts: pa.Array, hasher: RangeHasher
) -> tuple[np.ndarray, ...]:
    """Return the row index, feature index and value of every non-zero feature (COO format).

    Unigrams, bigrams and word shapes are each L2-normalised separately. Shapes generalise to words
    unseen in training. Normalisation hides how long and repetitive a text is, so its bucketed
    length and repeated-bigram ratio are added as features.
    """
    data, byte_offsets = flatten_to_bytes(texts)
    starts, ends = token_spans(_BYTE_KINDS[data], byte_offsets)
    hashes = hasher(data, starts, ends)
    word_offsets = np.searchsorted(starts, byte_offsets)
    rows = offsets_to_segment_ids(word_offsets)
    n_words = np.diff(word_offsets)
    same_row = rows[1:] == rows[:-1]
    unigrams = _l2_normalized_counts(rows, hashes)
    bigrams = _l2_normalized_counts(
        rows[1:][same_row], mix64(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:])[same_row]
    )
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = same_row & (hashes[1:] == hashes[:-1])
    shape_codes = (
        _BYTE_SHAPES[data[starts]] << np.uint64(8) | _BYTE_SHAPES[data[ends - 1]]
    ) * 2
    *shape_indices, shape_values = _l2_normalized_counts(
        rows, mix64(np.where(is_repeat, is_repeat, shape_codes))
    )
    shapes = *shape_indices, _SHAPE_WEIGHT * shape_values

    n_distinct_bigrams = np.bincount(bigrams[0], minlength=len(texts))
    repetition_ratio = 1 - (n_distinct_bigrams + 1) / np.maximum(n_words, 1)
    text_stats = [np.zeros(len(texts)), np.log(n_words + 1), 3 * repetition_ratio]
    buckets = [
        _l2_normalized_counts(
            np.arange(len(texts)),
            mix64(value.astype(np.uint64) + np.uint64(stat_id << 32)),
        )
        for stat_id, value in enumerate(text_stats, 1)
    ]
    return tuple(
        map(np.concatenate, zip(unigrams, bigrams, shapes, *buckets, strict=True))
    )


class FtrlLearner:
    """Follow-the-regularised-leader (FTRL) logistic regression with per-feature learning rates."""

    def __init__(self, n_features: int, config: TrainingConfig) -> None:
        self._training = config
        self._pull = np.zeros(n_features)
        self._squared_gradients = np.zeros(n_features)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the closed-form weights that minimise the cumulative regularised loss."""
        config, z = self._training, self._pull[features]
        denominator = (
            config.beta + np.sqrt(self._squared_gradients[features])
        ) / config.alpha + config.l2
        return -np.sign(z) * np.maximum(np.abs(z) - config.l1, 0) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        """Apply the FTRL update for one example. ``features`` must not contain duplicates."""
        weights = self.weights(features)
        old_sum_sq = self._squared_gradients[features]
        gradient = (_sigmoid(np.sum(weights * values)) - label) * values
        new_sum_sq = old_sum_sq + gradient**2
        sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._training.alpha
        self._pull[features] += gradient - sigma * weights
        self._squared_gradients[features] = new_sum_sq


def _fit_shard(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    shard = shard.sort_by("turn")
    hasher = RangeHasher()
    examples = []
    for texts in iter_text_slices(shard["text"].chunks):
        rows, features, values = extract_sparse_features(texts, hasher)
        flat_indices, inverse = np.unique(
            rows * _NUM_FEATURES + features, return_inverse=True
        )
        features = (flat_indices % _NUM_FEATURES).astype(np.int32)
        values = np.bincount(inverse, values).astype(np.float32)
        row_offsets = np.searchsorted(
            flat_indices, np.arange(len(texts) + 1) * _NUM_FEATURES
        )
        examples += [
            (features[lo:hi], values[lo:hi]) for lo, hi in pairwise(row_offsets)
        ]
    labels = shard["quality"].to_numpy()
    learner = FtrlLearner(_NUM_FEATURES, config)
    for epoch in range(config.epochs):
        for row in np.random.default_rng(epoch).permutation(len(examples)):
            learner.learn(*examples[row], labels[row])
    weights = learner.weights()
    nonzero_features = np.flatnonzero(weights)
    return pa.table({"feature": nonzero_features, "weight": weights[nonzero_features]})


def _l2_normalized_counts(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the square root of each feature's relative frequency in its row, in COO format."""
    features = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    flat_indices, counts = np.unique(
        rows << FEATURE_BITS | features, return_counts=True
    )
    row_ids = flat_indices >> FEATURE_BITS
    return (
        row_ids,
        flat_indices & (_NUM_FEATURES - 1),
        np.sqrt(counts / np.bincount(rows)[row_ids]),
    )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
