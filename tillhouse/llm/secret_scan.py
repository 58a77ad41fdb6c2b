"""Detect and redact credentials using only built-in Spark functions.

A permissive regex extracts candidates, most of which are long words, numbers or checksums. A random
forest trained on labelled findings filters out those false positives. Its trees are compiled into
a single SQL expression, so documents are scanned and redacted without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, explode_outer, expr, lit

from tillhouse.functions.text import sql_text
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.sampling import hash_sample
from tillhouse.sources.scratch import materialize, scratch_path, scratch_scope

REDACTED = "[SECRET]"

# Common words in English and source code. A value made up of these is rarely random.
DICTIONARY = tuple(
    """abstract access account action address admin all and api app application array auth base
    buffer build cache call change check class client code column com config connection content
    context control count create current data date default delete demo develop document dummy
    element enable entry error event example exception factory fake field file filter for format
    from function get group handle header here home host image index info init input insert
    instance inter item key length lib line list load local log main manager map max message method
    min model module name net node not number object option order output package page param parse
    pass password path placeholder point port private process product project property provider
    public query read record replace request resource response result sample secret select server
    service session set size source state status store stream string system table task test text
    the this time token type update url user util value version view with word work write
    your""".split()
)

# Keywords matched against a value, its context or its file path, grouped by what they indicate.
_CREDENTIAL_WORDS = "token|secret|passw|pwd|key|auth|bearer|credential"
_HARMLESS_WORDS = (
    r"sha\d|md5|hash|commit|checksum|digest|etag|uuid|revision|(?<![a-z])id\b"
)
_PLACEHOLDER_WORDS = r"example|sample|dummy|placeholder|changeme|your|xxxx|\*\*\*\*"
_SAMPLE_PATHS = r"test|example|sample|fixture|docs?/|\.md$"
_SETTINGS_PATHS = r"config|settings|secret|credential|\.(env|ini|ya?ml|properties|tf)$"
_GENERATED_PATHS = r"[.-]lock\b|\.sum$|\.min\.js$|\.svg$"

# Matches a long run of typical key characters; a quoted value after "=" or ":"; an unquoted value
# assigned to a credential name; or the password in a URL. The last two skip variables and calls.
# Lookbehinds must be bounded, so a name that exceeds the bound is assumed to match.
_LONG_USERNAME_PATTERN = r"[\w.%-]{29}"
_VALUE_PATTERN = (
    r"""(?<![\w+/-])(?:[\w+/-]{16,}+={0,2}(?!\w)|[\w+/-]{16,}+)"""
    r"""|(?<=["'])(?<=[=:] ?["'])(?!\[SECRET\])[^\s"']{8,}+(?=["'])"""
    r"""|(?<=[=:])(?![$<{\[])(?:"""
    r"""(?<=(?i:password|passwd|pwd|secret|token)=)[^\s"'&;,<(){\[]{8,}+(?![({\[])"""
    rf"""|(?<=://[\w.%-]{{0,28}}:|{_LONG_USERNAME_PATTERN}:)[^\s/@]{{6,}}+(?=@))"""
)
# The prefix between a credential name and its value: an assignment operator with any spacing or,
# in prose, whitespace followed by something other than a plain word. A long name is itself a
# candidate, so its match may already have consumed the "=".
_KEY_NAME_PATTERN = rf"(?:(?i:{_CREDENTIAL_WORDS})[\w-]{{0,31}}|[\w-]{{32}})"
_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\h*+(?>:=|=>|[=:])"""
_VALUE_PREFIX_PATTERN = (
    rf"""(?=["'\h=:])(?<=\w)(?:(?={_ASSIGNMENT_OPERATOR_PATTERN})(?<={_KEY_NAME_PATTERN}){_ASSIGNMENT_OPERATOR_PATTERN}"""
    rf"""|(?=\h++(?=\S{{8}})(?!\p{{L}}++\W?(?!\S)))(?<=(?i:{_CREDENTIAL_WORDS}|password|passwd)))"""
    rf"""|(?<==)(?<={_KEY_NAME_PATTERN}=)"""
)
# Matches any other value after that prefix, capturing the prefix as group 1. Skips variables, calls
# and URLs with credentials, and stops where a ``_VALUE_PATTERN`` match starts to avoid masking it.
_SETTING_PATTERN = (
    rf"""((?:{_VALUE_PREFIX_PATTERN})\h*+["']?+)(?![$<{{\[]|[\w+.-]++://[\w.%-]*+:)(?:"""
    rf"""(?<=["'])(?:(?!{_VALUE_PATTERN})[^\s"']){{8,}}+(?=["'])"""
    rf"""|(?![\w.]*+[({{\[])(?:(?!{_VALUE_PATTERN})[^\s"'&;,<(){{\[]){{8,}}+)"""
)
_CANDIDATE_PATTERN_SQL = sql_text(f"{_VALUE_PATTERN}|{_SETTING_PATTERN}")
_CONTEXT_CHARACTERS = 32
_OFFSET_BLOCK_SIZE = 128


@dataclass(frozen=True)
class SecretModel:
    """A random forest compiled to SQL over the feature array ``x``, with its training dictionary."""

    probability_sql: str
    dictionary: Sequence[str]
    threshold: float = 0.5


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 15,
    max_depth: int = 7,
    max_rows: int = 100_000,
) -> SecretModel:
    """Train a random forest on findings: ``value``, its ``before``/``after`` context and ``path``.

    ``is_secret`` is the label. Unlabelled rows are ignored and other nulls are treated as empty
    strings. Training uses the ``max_rows`` distinct findings with the lowest hashes. If either
    class is missing, the model is constant: it flags every candidate, or none if the sample has
    only negative labels.
    """
    input_columns = ["value", "before", "after", "path"]
    labelled_df = findings.filter("is_secret IS NOT NULL").select(
        *input_columns, "is_secret"
    )
    value, before, after, path = (f"coalesce({name}, '')" for name in input_columns)
    features = _features_sql(value, "''", before, after, path, dictionary)
    with scratch_scope():
        sample_df = hash_sample(materialize(labelled_df), max_rows)
        sample_df = materialize(
            sample_df.selectExpr(f"{features} AS x", "double(is_secret) AS label")
        )
        positive_rate = sample_df.agg(coalesce(avg("label"), lit(1.0))).first()[0]
        if positive_rate in (0, 1):
            return SecretModel(f"{positive_rate}D", dictionary)
        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            minInfoGain=0.002,
            seed=1,
        ).fit(sample_df.withColumn("features", array_to_vector(col("x"))))
        forest.save(model_path := scratch_path(findings.sparkSession, "forest"))
        rows = findings.sparkSession.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in rows}
    votes_sql = " + ".join(_tree_sql(nodes, tree_id, 0) for tree_id in range(num_trees))
    return SecretModel(f"({votes_sql}) / {num_trees}", dictionary)


def find_secrets(
    docs: DataFrame, model: SecretModel, path_column: str = "source"
) -> DataFrame:
    """Return ``doc_id, n_candidates, secrets, redacted_text`` for each row, including duplicates.

    Each secret has ``start`` and ``end`` character offsets (zero-based, half-open) and a
    ``probability``; the value itself is not returned. Null text has no candidates and stays null.
    """
    scanned_df, scan_column = _with_scored_candidates(docs, model, path_column)
    return scanned_df.selectExpr(
        "doc_id",
        f"size({scan_column}.values) AS n_candidates",
        f"{_secrets_sql(scan_column, model.threshold)} AS secrets",
        f"{_redacted_sql(scan_column, model.threshold)} AS redacted_text",
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, path_column: str = "source"
) -> DataFrame:
    """Replace each secret in ``text`` with ``[SECRET]``, keeping all rows and columns."""
    scanned_df, scan_column = _with_scored_candidates(docs, model, path_column)
    return scanned_df.withColumn(
        "text", expr(_redacted_sql(scan_column, model.threshold))
    ).drop(scan_column)


def _with_scored_candidates(
    docs: DataFrame, model: SecretModel, path_column: str
) -> tuple[DataFrame, str]:
    """Add a struct column of candidate values, the text around them (gaps) and their probabilities.

    Return the DataFrame and the name of the new column.
    """
    scan_column = unique_column_name(docs, "scan")
    path = f"coalesce(`{path_column}`, '')"
    prior_context = (
        "concat_ws('', get(_values, _n - 2), get(_gaps, _n - 1), get(_values, _n - 1))"
    )
    context = prior_context, "_gaps[_n]", "_gaps[_n + 1]"
    features = _features_sql("_value", *context, path, model.dictionary)
    # A match includes the value's prefix, which belongs to the preceding gap.
    values = f"""transform(
        regexp_extract_all(text, {_CANDIDATE_PATTERN_SQL}, 0),
        (_match, _n) -> substring(_match, length(_leads[_n]) + 1))"""
    gaps = f"""transform(
        split(text, {_CANDIDATE_PATTERN_SQL}), (_gap, _n) -> _gap || coalesce(get(_leads, _n), ''))"""
    # transform() over a single-element array acts as a let binding, so the value is computed once.
    scan_sql = f"""transform(
        array(regexp_extract_all(coalesce(text, ''), {_CANDIDATE_PATTERN_SQL}, 1)),
        _leads -> zip_with(
            array(IF(size(_leads) > 0, {values}, array())),
            array(IF(size(_leads) > 0, {gaps}, array())),
            (_values, _gaps) -> named_struct(
                'values', _values,
                'gaps', _gaps,
                'probabilities', transform(
                    transform(_values, (_value, _n) -> {features}),
                    x -> {model.probability_sql})))[0])"""
    return docs.withColumn(scan_column, explode_outer(expr(scan_sql))), scan_column


def _features_sql(
    value: str,
    prior_context: str,
    before: str,
    after: str,
    path: str,
    dictionary: Sequence[str],
) -> str:
    """Build the SQL expression for a candidate's feature array.

    Features cover length, character classes and their transitions, dictionary coverage, path and
    context. ``prior_context`` precedes ``before`` and contains the value's key name when that name
    is itself a candidate.
    """

    def match_ratio(pattern: str) -> str:
        return (
            f"regexp_count({value}, {sql_text(pattern)}) / greatest(length({value}), 1)"
        )

    def matches(text: str, pattern: str) -> str:
        return f"lower({text}) RLIKE {sql_text(pattern)}"

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    unmatched_length = (
        f"length(regexp_replace(lower({value}), {sql_text(dictionary_pattern)}, ''))"
    )
    left_context = f"substring_index(right({before}, {_CONTEXT_CHARACTERS}), '\\n', -1)"
    right_context = f"substring_index(left({after}, {_CONTEXT_CHARACTERS}), '\\n', 1)"
    # Matching on reversed text finds the key name at any distance without searching the whole gap.
    reversed_context = f"reverse({prior_context} || {before})"
    has_credential_name = matches(
        reversed_context,
        rf"^([^\w\n]*+[\w-]*?({_CREDENTIAL_WORDS[::-1]})|:[\w.%-]*+//:)",
    )
    follows_long_username = f"startswith({after}, '@') AND {matches(reversed_context, f'^:{_LONG_USERNAME_PATTERN}')}"
    features = [
        f"length({value})",
        f"size(array_distinct(split({value}, '')))",
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"),
        f"1 - {unmatched_length} / greatest(length({value}), 1)",
        matches(value, _PLACEHOLDER_WORDS),
        matches(path, _SAMPLE_PATHS),
        matches(path, _SETTINGS_PATHS),
        matches(path, _GENERATED_PATHS),
        f"{has_credential_name} OR {follows_long_username}",
        matches(left_context, rf"({_HARMLESS_WORDS})\w*\W*$"),
        matches(left_context, r"""[=:]\s*["']?$"""),
        matches(f"{left_context} || ' ' || {right_context}", _PLACEHOLDER_WORDS),
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _tree_sql(nodes: dict, tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / (sum(node.impurityStats) or 1)!r}D"
    threshold = node.split.leftCategoriesOrThreshold[0]
    left_sql, right_sql = (
        _tree_sql(nodes, tree_id, child) for child in (node.leftChild, node.rightChild)
    )
    return (
        f"IF(x[{node.split.featureIndex}] <= {threshold!r}D, {left_sql}, {right_sql})"
    )


def _secrets_sql(scan_column: str, threshold: float) -> str:
    """Build the SQL expression for the offsets and probability of each detected secret.

    Offsets are cumulative sums, computed in blocks because appending to an array copies it.
    """
    start = f"_seen.at + length({scan_column}.gaps[_n])"
    end = f"{start} + length({scan_column}.values[_n])"
    probability = f"{scan_column}.probabilities[_n]"
    count = f"size({scan_column}.values)"
    secret = (
        f"named_struct('start', {start}, 'end', {end}, 'probability', {probability})"
    )
    empty_array = "CAST(array() AS array<struct<start: bigint, end: bigint, probability: double>>)"
    block_indices = f"sequence(_block * {_OFFSET_BLOCK_SIZE}, least((_block + 1) * {_OFFSET_BLOCK_SIZE}, {count}) - 1)"
    block_lengths = f"""transform(
        sequence(0, int(({count} - 1) DIV {_OFFSET_BLOCK_SIZE})),
        _block -> aggregate({block_indices}, 0L,
            (_sum, _n) -> _sum + length({scan_column}.gaps[_n]) + length({scan_column}.values[_n])))"""
    block_start = (
        "aggregate(slice(_lengths, 1, _block), 0L, (_sum, _more) -> _sum + _more)"
    )
    block_secrets = f"""aggregate(
        {block_indices},
        named_struct('at', {block_start}, 'found', {empty_array}),
        (_seen, _n) -> named_struct(
            'at', {end},
            'found', IF({probability} >= {threshold}, _seen.found || array({secret}), _seen.found)),
        _seen -> _seen.found)"""
    return f"""IF(array_max({scan_column}.probabilities) >= {threshold},
        transform(
            array({block_lengths}),
            _lengths -> flatten(transform(_lengths, (_length, _block) -> {block_secrets})))[0],
        {empty_array})"""


def _redacted_sql(scan_column: str, threshold: float) -> str:
    replacement = f"""IF(get({scan_column}.probabilities, _n) >= {threshold},
        '{REDACTED}', coalesce(get({scan_column}.values, _n), ''))"""
    return f"""IF(array_max({scan_column}.probabilities) >= {threshold},
        array_join(transform({scan_column}.gaps, (_gap, _n) -> _gap || {replacement}), ''), text)"""
