"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
other tables. All but the last preserve their input columns, including any extra ones. See each
stage for how it handles nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import queries
from tillhouse.llm.decontamination import Benchmark, drop_contaminated
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.sources.scratch import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is scored as empty; without labels, keep all rows."""
    return drop_low_quality(
        docs, queries.build_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages; keep any with no words."""
    return drop_contaminated(
        docs, Benchmark(queries.read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute ``n_chars``. Keep all rows, even with null text."""
    redacted_df = redact_secrets(docs, queries.build_secret_model(spark))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and n-best segmentations for each row. Null or empty text yields no ids."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece_nbest", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(stage, spark, docs, sf_dir)
    return docs
