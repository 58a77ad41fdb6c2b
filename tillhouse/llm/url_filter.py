"""Filter URLs using an allow/block list and association rules mined from labelled URLs.

Each URL is represented as a set of tokens from its host, path and query. As in FP-growth, frequent
itemsets for each verdict are grown from each token's conditional pattern base. Itemsets that meet
the support and confidence thresholds and improve on their subsets become rules, which are indexed
by their rarest token for matching.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.columns import ascii_lower, content_hash, null_to_empty
from tillhouse.llm.sampling import hash_sample
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.frames import create_empty_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import get_shuffle_partition_count

ALLOW, BLOCK = "allow", "block"

RULE_COLUMNS = {
    "tokens": "array<string>",
    "verdict": "string",
    "support": "double",
    "confidence": "double",
    "rarest": "string",
}

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and sample size for association rule mining.

    Rules are mined from the ``max_examples`` distinct labelled URLs with the lowest hashes. All of
    their tokens are considered, and there is no limit on rule length.
    """

    min_support: float = 0.01
    min_examples: int = 3
    min_confidence: float = 0.9
    max_examples: int = 1_000_000


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct host, path and query tokens, such as ``host:example`` and ``path:shop``."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def apply_url_list(pages: DataFrame, url_list: Mapping[str, str]) -> DataFrame:
    """Apply an allow/block list, returning ``page_id, url, host, path, rule, verdict`` per row.

    ``url_list`` maps rules such as ``example.net/en/`` to verdicts. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching rule applies;
    ``rule`` and ``verdict`` are null if none matches. A URL that is null or lacks ``://`` has an
    empty host and path.
    """
    host, path = col("host"), col("path")
    rule_matches = []
    for rule in sorted(url_list, key=lambda rule: (-len(rule), rule)):
        domain, slash, prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + prefix
        )
        rule_matches.append(when(is_match, array(lit(rule), lit(url_list[rule]))))
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    url = col("url")
    return pages.select(
        "page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")
    ).select("*", longest_match[0].alias("rule"), longest_match[1].alias("verdict"))


def mine_url_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules, with schema ``RULE_COLUMNS``, from ``url`` and ``verdict`` columns.

    Duplicate rows count once, and rows with a null URL or an unknown verdict are ignored.
    """
    valid_df = labelled_df.where(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    sample_df = hash_sample(valid_df.select("url", "verdict"), config.max_examples)
    examples_df = materialize(
        sample_df.withColumn("example", monotonically_increasing_id())
    )
    num_examples = examples_df.count()
    min_count = max(config.min_examples, config.min_support * num_examples)
    if num_examples < min_count:
        return create_empty_df(labelled_df.sparkSession, RULE_COLUMNS)

    tokens_df = examples_df.withColumn("token", explode(url_tokens(col("url")))).drop(
        "url"
    )
    frequent_df = tokens_df.groupBy("token").agg(F.count("*").alias("uses"))
    frequent_df = materialize(frequent_df.where(col("uses") >= min_count))
    bases_df = _build_pattern_bases(
        lookup_join(tokens_df, frequent_df, ["token"], "inner")
    )
    strong_rules_df = materialize(
        _mine_strong_rules(bases_df, num_examples, min_count, config.min_confidence)
    )
    return materialize(_drop_redundant_rules(strong_rules_df))


def classify_urls(
    pages: DataFrame,
    url_list: Mapping[str, str],
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Assign a verdict to every row, regardless of its id and including duplicates.

    ``apply_url_list`` takes precedence. Otherwise the matching mined rule with the highest
    confidence applies, with ties broken by highest support and then in favour of ``block``. That
    rule is reported in ``mined_rule`` and ``confidence``. Unmatched URLs, including nulls, get the
    ``default`` verdict.
    """
    verdicts_df = apply_url_list(pages, url_list).withColumn(
        "key", content_hash(null_to_empty(col("url")))
    )
    unlisted_df = verdicts_df.where("rule IS NULL").select("key", "url").distinct()
    best_rules = _match_rules(unlisted_df, mined_rules).groupBy("key")
    best_rules = best_rules.agg(
        F.max(struct("confidence", "support", "verdict", "tokens")).alias("best")
    )
    return lookup_join(
        verdicts_df.drop("url"), materialize(best_rules), ["key"]
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", "best.verdict", lit(default)).alias("verdict"),
        array_join("best.tokens", " ").alias("mined_rule"),
        "best.confidence",
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, group)


def _build_pattern_bases(tokens_df: DataFrame) -> DataFrame:
    """Build each token's conditional pattern base.

    Each row has the token (``rarest``), the more frequent tokens it co-occurs with (``commoner``)
    and a URL count per verdict.
    """
    rarest_first = sort_array(collect_list(struct("uses", "token")))["token"]
    return (
        tokens_df.groupBy("example", "verdict")
        .agg(rarest_first.alias("tokens"))
        .groupBy("tokens")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
        .select("*", posexplode("tokens").alias("place", "rarest"))
        .groupBy("rarest", expr("slice(tokens, place + 2, size(tokens)) AS commoner"))
        .agg(*(F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)))
    )


def _mine_strong_rules(
    bases_df: DataFrame, num_examples: int, min_count: float, min_confidence: float
) -> DataFrame:
    """Mine rules that meet the support and confidence thresholds.

    The result includes all non-redundant rules and their qualifying subsets.
    """
    schema = create_empty_df(bases_df.sparkSession, RULE_COLUMNS).schema
    arrow_schema = to_arrow_schema(schema)

    def mine_base(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern_base = pa.Table.from_batches(batches)
        rarest = pattern_base["rarest"][0].as_py()
        bitmaps = _build_url_bitmaps(pattern_base, rarest)
        for verdict, opposite in ((ALLOW, BLOCK), (BLOCK, ALLOW)):
            itemsets = _grow_rules(
                rarest, bitmaps[verdict], bitmaps[opposite], min_count, min_confidence
            )
            rules = (
                (sorted(rule), verdict, n / num_examples, confidence, rarest)
                for rule, n, confidence in itemsets
            )
            for rule_batch in batched(rules, _RULES_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*rule_batch, strict=True)), schema=arrow_schema
                )

    # Even a small pattern base can be expensive to mine, so partitions must not be coalesced by size.
    partitioned_df = bases_df.repartition(
        get_shuffle_partition_count(bases_df), "rarest"
    )
    return partitioned_df.groupBy("rarest").applyInArrow(mine_base, schema)


def _build_url_bitmaps(
    pattern_base: pa.Table, rarest: str
) -> dict[str, dict[str, int]]:
    """Build an integer bitmap of the pattern base's matching URLs for each verdict and token.

    No token is rarer than ``rarest``, so the total bit count is bounded by the number of token
    occurrences in the sample.
    """
    prefix_paths = (
        pattern_base["commoner"].cast(pa.large_list(pa.large_string())).combine_chunks()
    )
    encoded = prefix_paths.flatten().dictionary_encode()
    tokens = [*encoded.dictionary.to_pylist(), rarest]
    has_token = np.zeros((len(tokens), len(pattern_base)), bool)
    has_token[
        encoded.indices.to_numpy(), prefix_paths.value_parent_indices().to_numpy()
    ] = True
    has_token[-1] = True
    counts_by_verdict = {
        verdict: pattern_base[verdict].to_numpy() for verdict in (ALLOW, BLOCK)
    }
    return {
        verdict: {
            token: int.from_bytes(np.packbits(np.repeat(row_mask, counts)).tobytes())
            for token, row_mask in zip(tokens, has_token, strict=True)
        }
        for verdict, counts in counts_by_verdict.items()
    }


def _grow_rules(
    rarest: str,
    pos_bitmaps: Mapping[str, int],
    neg_bitmaps: Mapping[str, int],
    min_count: float,
    min_confidence: float,
) -> Iterator[tuple[list[str], int, float]]:
    """Yield each strong rule's tokens, support count and confidence.

    ``pos_bitmaps`` covers URLs with the target verdict (positives), and ``neg_bitmaps`` the rest
    (negatives). Each added token must exclude a negative that no other token in the rule excludes.
    Otherwise the rule and all its extensions would be at least as confident without it. As a
    result, tokens that always co-occur are not combined, and rules with confidence 1 are not
    extended.
    """
    stack = [
        ([rarest], pos_bitmaps[rarest], neg_bitmaps[rarest], [], list(pos_bitmaps))
    ]
    while stack:
        rule, positives, negatives, exclusions, candidates = stack.pop()
        count = positives.bit_count()
        if count < min_count:
            continue
        if (confidence := count / (count + negatives.bit_count())) >= min_confidence:
            yield rule, count, confidence
        candidates = [
            token
            for token in candidates
            if negatives & ~neg_bitmaps[token]
            and (positives & pos_bitmaps[token]).bit_count() >= min_count
            and all(bitmap & neg_bitmaps[token] for bitmap in exclusions)
        ]
        unavoidable_negatives = reduce(
            and_, (neg_bitmaps[token] for token in candidates), negatives
        )
        if count / (count + unavoidable_negatives.bit_count()) < min_confidence:
            continue
        for i, token in enumerate(candidates):
            next_exclusions = [
                *(bitmap & neg_bitmaps[token] for bitmap in exclusions),
                negatives & ~neg_bitmaps[token],
            ]
            next_matches = (
                positives & pos_bitmaps[token],
                negatives & neg_bitmaps[token],
            )
            stack.append(
                ([*rule, token], *next_matches, next_exclusions, candidates[:i])
            )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules whose tokens it contains, using the rarest token as the join key."""
    probes_df = urls.withColumn("present", url_tokens(col("url"))).drop("url")
    probes_df = probes_df.withColumn("rarest", explode_outer("present"))
    has_all_tokens = "size(array_except(tokens, present)) = 0"
    return lookup_join(
        probes_df, rules, ["rarest"], "inner", condition=has_all_tokens
    ).drop("present")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if removing one of its tokens gives a rule with equal or higher confidence."""
    subsets_df = rules.selectExpr(
        "*", "explode(transform(tokens, t -> array_remove(tokens, t))) part"
    )
    subrules_df = rules.selectExpr(
        "tokens AS part", "verdict", "confidence AS part_confidence"
    )
    redundant_df = subsets_df.join(subrules_df, ["part", "verdict"]).where(
        "part_confidence >= confidence"
    )
    return rules.join(
        redundant_df.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )
