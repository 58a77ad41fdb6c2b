"""Tests for the secret scanner. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql.functions import regexp_replace

from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import row_multiset, data_dir, get_physical_plan, records
from tillhouse.llm.queries import read_corpus_table, build_secret_model
from tillhouse.llm.secret_examples import generate_example_findings
from tillhouse.llm.secret_scan import (
    REDACTED,
    find_secrets,
    redact_secrets,
    train_secret_model,
)

HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "Zq8vN2xKp7Lm4RtY0wBc5HdJ9sFg3AeU"


@pytest.fixture(scope="module")
def model(spark):
    return build_secret_model(spark)


def test_random_forest_generalizes_to_unseen_findings(spark, model):
    unseen_df = generate_example_findings(spark, 600, seed=1).selectExpr(
        "is_secret AS doc_id", "before || value || after AS text", "path AS source"
    )
    result_df = find_secrets(unseen_df, model).filter("doc_id OR n_candidates > 0")
    confusion_matrix = row_multiset(
        result_df.selectExpr("doc_id", "size(secrets) > 0 AS reported")
    )
    assert confusion_matrix[True, True] >= 20 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] >= 20 * confusion_matrix[False, True]
    assert confusion_matrix[True, True] > 100 < confusion_matrix[False, False]


def test_locates_and_redacts_secrets_and_preserves_other_text(spark, model):
    benign_text = (
        f"commit {HEX_DIGEST}, 4111000011110000, Donaudampfschifffahrt, get_user_account_status, "
        'token = "your_token_goes_here", com/example/service/handler'
    )
    annotated_texts = [
        f'🙂 é token = "<{HEX_DIGEST}>" and {benign_text}\nAPI_KEY=<{ALPHANUMERIC_TOKEN}>',
        f"password: '<x7!Kq2mZ9>' {generate_text(1, 30_000)} <ghp_{ALPHANUMERIC_TOKEN}>",
        f'secret="<{HEX_DIGEST}>"\n' * 300,
        benign_text,
    ]
    rows = [(n, re.sub("[<>]", "", text)) for n, text in enumerate(annotated_texts)]
    docs = create_corpus_df(spark, "documents", [*rows, *EDGE_CASE_ROWS])
    results = find_secrets(docs, model)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(results))

    results = records(results)
    for (_, text), annotated_text, row in zip(rows, annotated_texts, results):
        values = [text[secret["start"] : secret["end"]] for secret in row["secrets"]]
        assert values == re.findall("<(.*?)>", annotated_text)
        assert row["redacted_text"] == re.sub("<.*?>", REDACTED, annotated_text)
    assert [
        (row["doc_id"], row["redacted_text"]) for row in results[len(rows) :]
    ] == EDGE_CASE_ROWS


def test_redacts_only_secret_tokens_in_sample_corpus(spark, model):
    docs = read_corpus_table(spark, data_dir("sf0.01"), "documents")
    expected = regexp_replace("text", '(?<=token = ")[0-9a-f]{40}', REDACTED)
    redacted_df = redact_secrets(docs.withColumn("wanted", expected), model)
    outcomes = row_multiset(
        redacted_df.selectExpr("text = wanted", f"contains(text, '{REDACTED}')")
    )
    assert set(outcomes) == {(True, True), (True, False)}


def test_reports_every_candidate_without_training_data(spark):
    fallback_model = train_secret_model(generate_example_findings(spark, 0))
    docs = create_corpus_df(spark, "documents", [(1, "a Donaudampfschifffahrt")])
    assert row_multiset(redact_secrets(docs, fallback_model), "text") == {
        f"a {REDACTED}": 1
    }


def test_redacts_short_passwords_in_configs_and_urls_idempotently(spark, model):
    annotated_texts = [
        "export DB_PASSWORD=<x7!Kq2mZ9>\nexport DB_PORT=5432",
        "Server=db;Pwd=<Rt5#uW8$qLz>;Timeout=30",
        "see postgres://app:<h4Vq!9zTk2>@db.example/shop or redis://:<Jw7%21pX3m>@cache.example",
        "password=$DB_PASSWORD token=read_token() https://app:${PASSWORD}@db.example:8080/a@b",
    ]
    rows = [(n, re.sub("[<>]", "", text)) for n, text in enumerate(annotated_texts)]
    expected = [re.sub("<.*?>", REDACTED, text) for text in annotated_texts]
    docs = create_corpus_df(spark, "documents", [*rows, *enumerate(expected)])
    results = records(find_secrets(docs, model))
    assert [row["redacted_text"] for row in results] == expected * 2
    assert not any(row["secrets"] for row in results[len(rows) :])


def test_reports_offset_of_every_secret_in_long_document(spark, model):
    line = f'é token = "{ALPHANUMERIC_TOKEN}"\n'
    num_lines = 12_800
    docs = create_corpus_df(spark, "documents", [(1, line * num_lines)])
    [result] = records(find_secrets(docs, model).select("secrets.start"))
    assert result["start"] == list(
        range(line.index(ALPHANUMERIC_TOKEN), len(line) * num_lines, len(line))
    )


def test_redacts_credentials_across_key_name_and_whitespace_variants(spark, model):
    # The passwords and account names are fake.
    prefixes = [
        *(
            "password: ",
            "password = ",
            "API_KEY=",
            "é auth:\t",
            '"pwd" : ',
            "secret := ",
        ),
        *(
            "DATABASE_PASSWORD=",
            "DATABASE_PASSWORD= ",
            "AWS_SECRET_ACCESS_KEY: ",
            "Bearer ",
        ),
        *(
            f"passwd{' ' * 90}={' ' * 90}",
            f"token_{'of_the_shop_' * 9}: ",
            "auth: token=",
        ),
        *("secret-prod: ", "with the key "),
    ]
    users = [
        "app",
        "reporting_service_account_of_the_shop",
        "the_reporting_service." * 9,
    ]
    annotated_texts = [
        *(f"{prefix}<x7!Kq2mZ9>\nport: 5432" for prefix in prefixes),
        *(f"auth: postgres://{user}:<x7!Kq2mZ9>@db.example/shop" for user in users),
        'password:   "<x7!Kq2mZ9>", key = <Rt5#uW8$qLz>',
        *(
            "password: $DB_PASSWORD",
            "token = read_token()",
            "key: username",
            "auth: required",
        ),
        *("Author: Jonathan Doe", "Keywords: learning, networks", "the key: patience."),
        *(
            "key = self.name",
            "password: changeme",
            "the bearer instruments",
            "tokens: 12345678",
        ),
        *("authored: 2021-03-04", "The secret: Everything!", "Key: C-sharp-minor"),
    ]
    rows = [(n, re.sub("[<>]", "", text)) for n, text in enumerate(annotated_texts)]
    expected = [re.sub("<.*?>", REDACTED, text) for text in annotated_texts]
    docs = create_corpus_df(spark, "documents", [*rows, *enumerate(expected)])
    results = records(find_secrets(docs, model))
    assert [row["redacted_text"] for row in results] == expected * 2
    for (_, text), annotated_text, row in zip(rows, annotated_texts, results):
        values = [text[secret["start"] : secret["end"]] for secret in row["secrets"]]
        assert values == re.findall("<(.*?)>", annotated_text)
