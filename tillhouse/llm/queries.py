"""Queries that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from tillhouse.llm.decontamination import Benchmark, find_contamination
from tillhouse.llm.embedding_dedup import find_similar_vectors
from tillhouse.llm.licenses import KEY_PHRASES, find_licenses, create_template_df
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.quality import QualityModel, train_quality_model
from tillhouse.llm.secret_examples import generate_example_findings
from tillhouse.llm.secret_scan import SecretModel, find_secrets, train_secret_model
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.tokenization import SentencePieceTokenizer
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_list,
    classify_urls,
    mine_url_rules,
)
from tillhouse.llm.warc import WebArchive, resolve_revisits
from tillhouse.sources.scratch import materialize, scratch_path

QUALITY_THRESHOLD = 0.3
N_BEST = 4
PIECE_MODEL = "piece_bpe_32k.model"
URL_LIST = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% held out from training, or null for a null id."""
    return crc32(doc_id.cast("string")) % 5 == 0


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled ``docs``, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out(col("doc_id"))))


def build_secret_model(spark: SparkSession) -> SecretModel:
    """Train the secret scanner's forest classifier on the built-in labelled findings."""
    return train_secret_model(generate_example_findings(spark))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id, n_tokens`` and the ``SentencePieceTokenizer.encode`` fields for each row."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = SentencePieceTokenizer(
        docs.sparkSession, os.path.join(model_dir, PIECE_MODEL)
    )
    encoded_df = docs.select(
        "doc_id", tokenizer.encode(col("text"), N_BEST).alias("encoding")
    )
    return encoded_df.select(
        "doc_id", size("encoding.ids").alias("n_tokens"), "encoding.*"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, spans and benchmark items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, Benchmark(items)).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "to_json(spans) AS spans",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        build_quality_model(docs, data_dir).score(spark, col("text")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's candidate and secret counts, secret spans and redacted text hash."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, build_secret_model(spark)).selectExpr(
        "doc_id",
        "n_candidates",
        "size(secrets) AS n_secrets",
        "to_json(secrets) AS secrets",
        "sha2(redacted_text, 256) AS redacted_sha256",
    )


def sentencepiece_nbest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, three next-best segmentations and round-trip check."""
    return tokenize_documents(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and top similarity. ``base`` means key-phrase hits."""
    matches_df = find_licenses(
        read_corpus_table(spark, data_dir, "documents"), create_template_df(spark)
    )
    key_phrase_matches = F.filter(
        "matches", lambda match: match["template"] < len(KEY_PHRASES)
    )
    return matches_df.withColumn("base", key_phrase_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL list, falling back to rules mined from the pages it matches."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_LIST, mine_url_rules(apply_url_list(pages, URL_LIST))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 200+ bytes, and hash the remainder."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.9), connected component and keep flag."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the URL index, and summarise each record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive(spark, scratch_path(spark, "archive"))
    archive.write(pages)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = (
        archive.read(archive.find(pages)).withColumns(payload_cols).drop("payload")
    )
    return resolve_revisits(materialize(records), list(payload_cols)).selectExpr(
        "page_id", *payload_cols, "record_type", "original_page_id AS refers_to"
    )
