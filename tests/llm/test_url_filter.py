"""Tests for URL allow/block lists and mined URL rules. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest

from tests.llm.corpus import assert_matches_sql, create_corpus_df, write_corpus
from tests.support import row_multiset, create_df, records
from tillhouse.llm import queries_sql
from tillhouse.llm.queries import URL_LIST, url_filter
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    MiningConfig,
    classify_urls,
    mine_url_rules,
)


def test_query_matches_sql_on_edge_cases(spark, tmp_path):
    urls = [
        *(
            "http://A.Example.NET/en/1",
            "http://example.net/EN/1",
            "x://net/",
            "http://a.net",
        ),
        *(
            "http://a.net?/",
            "http://magnet/",
            "http://badexample.net/en/",
            "http://a.net:80/x",
        ),
        *(
            "//a.net/x",
            "a/?u=https://É.org/fr/\n#f://b.net/",
            "https://example.com/de/?q#f",
        ),
        *(
            None,
            "",
            "://",
            "http://elsewhere.test/never/seen",
            f"http://a.test/{'w/' * 5000}",
        ),
        *(
            f"https://s{n}.net/{'/'.join(f't{k}' for k in range(40))}/casino"
            for n in range(8)
        ),
        f"https://other.test/{'/'.join(f't{k}' for k in range(40))}",
    ]
    input_dir = write_corpus(
        tmp_path, pages=[*enumerate(urls), (0, urls[0]), (None, urls[-1])]
    )
    actual = url_filter(spark, input_dir).toArrow()
    assert_matches_sql(actual, input_dir, queries_sql.LISTED_URL_RULES)
    for row in records(actual):
        fallback_verdict = (
            BLOCK if row["host"] == "other.test" or row["mined_rule"] else ALLOW
        )
        assert row["verdict"] == URL_LIST.get(row["rule"], fallback_verdict)


def test_mined_rules_match_brute_force_and_classify_unseen_urls(crowded_spark):
    examples = {}
    for site, offer, item, n in product(
        "ab", ["free", "buy"], ["pills", "books"], range(5)
    ):
        is_blocked = (offer, item) == ("free", "pills") and (site, n) != ("a", 0)
        tokens = {f"host:{site}", f"path:{offer}", f"path:{item}"}
        examples[f"http://{site}/{offer}-{item}/{site}{offer}{item}{n}"] = (
            tokens,
            is_blocked,
        )
    labelled = [
        (url, BLOCK if is_blocked else ALLOW)
        for url, (_, is_blocked) in examples.items()
    ]
    labelled += [labelled[0], (None, BLOCK), ("http://a/free", None)]
    labelled = create_df(crowded_spark, "url string, verdict string", labelled)
    rules_df = mine_url_rules(labelled, MiningConfig(min_support=0.125))

    strong_rules = {}
    vocabulary = sorted(set().union(*(tokens for tokens, _ in examples.values())))
    for rule in (rule for size in (1, 2, 3) for rule in combinations(vocabulary, size)):
        labels = [
            is_blocked
            for tokens, is_blocked in examples.values()
            if tokens >= set(rule)
        ]
        for verdict in (ALLOW, BLOCK):
            if (support_count := labels.count(verdict == BLOCK)) >= max(
                5, 0.9 * len(labels)
            ):
                strong_rules[rule, verdict] = support_count / len(labels)
    expected = {
        (rule, verdict): confidence
        for (rule, verdict), confidence in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), 0) < confidence
            for subset in combinations(rule, len(rule) - 1)
        )
    }
    actual = {
        (tuple(r["tokens"]), r["verdict"]): r["confidence"] for r in records(rules_df)
    }
    assert actual == pytest.approx(expected)

    unseen_urls = [
        "http://c/PILLS/free",
        "http://c/free/books",
        "http://c/pills",
        "http://d/free/pills",
    ]
    pages_df = create_corpus_df(crowded_spark, "pages", enumerate(unseen_urls))
    verdicts = row_multiset(
        classify_urls(pages_df, {"d/": ALLOW}, rules_df), "page_id", "verdict"
    )
    assert set(verdicts) == {(0, BLOCK), (1, ALLOW), (2, ALLOW), (3, ALLOW)}


def mine_sorted_rules(spark, examples):
    rows = [
        (f"x:///{'/'.join(tokens)}#{n}", label)
        for n, (tokens, label) in enumerate(examples)
    ]
    rules = records(
        mine_url_rules(create_df(spark, "url string, verdict string", rows))
    )
    return sorted(
        (r["tokens"], r["verdict"], r["support"], r["confidence"]) for r in rules
    )


def test_mines_all_rules_from_urls_with_many_frequent_tokens(spark):
    rng = random.Random(1)
    site_tokens = [f"site{n}" for n in range(8)]
    examples = []
    for n in range(300):
        if n < 100:
            examples.append(([*site_tokens, *["casino"] * (n < 15)], BLOCK))
        else:
            tokens = [f"w{k}" for k in range(10) if rng.random() < 0.8]
            is_blocked = rng.random() < (
                0.9 if {"w0", "w1", "w2"} <= set(tokens) else 0.1
            )
            examples.append((tokens, BLOCK if is_blocked else ALLOW))
    counts = Counter(
        (rule, verdict)
        for tokens, verdict in examples
        for size in range(1, len(tokens) + 1)
        for rule in combinations(sorted(f"path:{token}" for token in tokens), size)
    )

    def compute_confidence(rule, verdict):
        return counts[rule, verdict] / (counts[rule, ALLOW] + counts[rule, BLOCK] or 1)

    expected = sorted(
        (list(rule), verdict, count / 300, confidence)
        for (rule, verdict), count in counts.items()
        if count >= 3 and (confidence := compute_confidence(rule, verdict)) >= 0.9
        if all(
            compute_confidence(subset, verdict) < confidence
            for subset in combinations(rule, len(rule) - 1)
        )
    )
    assert (["path:casino"], BLOCK, 0.05, 1.0) in expected
    assert mine_sorted_rules(spark, examples) == expected


def test_mines_long_rule_among_always_cooccurring_tokens(spark):
    common_tokens = [f"fixed{n}" for n in range(60)]
    rule_tokens = [f"w{n:02}" for n in range(30)]
    examples = [([*common_tokens, *rule_tokens], BLOCK)] * 5
    examples += [
        ([*common_tokens, *subset], ALLOW) for subset in combinations(rule_tokens, 29)
    ]
    rule = [f"path:{token}" for token in rule_tokens]
    assert mine_sorted_rules(spark, examples) == [(rule, BLOCK, 5 / 35, 1.0)]
