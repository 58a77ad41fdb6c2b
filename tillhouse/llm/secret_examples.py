"""Synthetic labelled findings to bootstrap the secret scanner until reviewed ones are available.

Every value is generated from a hash of its row id. None is, or ever was, a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import sql_text
from tillhouse.llm.secret_scan import DICTIONARY

# Text that can precede a value, grouped by what it implies about the value.
_CONTEXT_PREFIXES = {
    "credential": (
        'token = "',
        "API_KEY=",
        'password: "',
        "secret_key = '",
        "Authorization: Bearer ",
        '"access_token": "',
        "export DB_PASSWORD=",
        'client_secret="',
        "auth: ",
        "the key ",
    ),
    "harmless": (
        "commit ",
        'sha256 = "',
        "checksum: ",
        '"request_id": "',
        "md5 ",
        'etag="',
        "revision ",
        'content_hash = "',
        "order id ",
    ),
    "neutral": (
        "",
        "and then ",
        "see ",
        'name = "',
        "(",
        "value: ",
        "as in ",
        "* ",
        "TITLE=",
    ),
}
_CONTEXT_SUFFIXES = (
    '"\n',
    "\n",
    " and so on",
    '" }',
    ". Then",
    ")",
    "",
    '" for now',
    ", or",
)
_PATHS = (
    "src/client.py",
    "config/prod.yaml",
    ".env",
    "tests/test_login.py",
    "docs/setup.md",
    "deploy/main.tf",
    "forum",
    "blog",
    "",
    "yarn.lock",
)
_SYLLABLES = "an ber ch de ei en er es ga heit in la lich ment nd on ou que re sch st th tion ung"


def generate_example_findings(
    spark: SparkSession, n_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``value, before, after, path, is_secret`` rows of credentials and false positives.

    A key with a vendor prefix is a secret in any context. A random string is a secret in a
    credential context, or in a neutral context outside a lock file. Hex strings, UUIDs and
    passwords are secrets only in a credential context. Identifiers, words, numbers, paths and
    placeholders are never secrets.
    """

    def randint_sql(salt: str, upper_bound: int) -> str:
        return f"int(pmod(xxhash64(id, {seed}, '{salt}'), {upper_bound}))"

    def choice_sql(salt: str, choices: Sequence[str]) -> str:
        return f"array({', '.join(map(sql_text, choices))})[{randint_sql(salt, len(choices))}]"

    def sample_sql(choices: Sequence[str], min_size: int, max_size: int) -> str:
        array_sql = f"array({', '.join(map(sql_text, choices))})"
        indices_sql = (
            f"sequence(1, {min_size} + {randint_sql('parts', max_size - min_size + 1)})"
        )
        return f"transform({indices_sql}, n -> {array_sql}[pmod(xxhash64(id, {seed}, n), {len(choices)})])"

    hex_digits = f"sha2(concat(id, '/', {seed}), 512)"
    base64_chars = f"base64(unhex(left({hex_digits}, 108)))"
    alnum_chars = f"translate({base64_chars}, '+/', 'Qx')"
    terms = sample_sql(DICTIONARY, 3, 6)
    pseudo_word = f"array_join({sample_sql(_SYLLABLES.split(), 6, 11)}, '')"
    uuid_regex_args = r"'^(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5'"
    in_credential_context = "lead = 'credential'"
    in_suspicious_context = (
        f"{in_credential_context} OR lead = 'neutral' AND path != 'yarn.lock'"
    )
    templates = [
        (
            f"{choice_sql('vendor', ('ghp_', 'sk-', 'sk_live_', 'AIza'))} || left({alnum_chars}, 36)",
            "true",
        ),
        (f"'AKIA' || upper(left({alnum_chars}, 16))", "true"),
        (
            f"left({base64_chars}, 20 + {randint_sql('length', 45)})",
            in_suspicious_context,
        ),
        (
            f"left({hex_digits}, 32 + 8 * {randint_sql('length', 5)})",
            in_credential_context,
        ),
        (
            f"upper(left({hex_digits}, 32 + 8 * {randint_sql('length', 5)}))",
            in_credential_context,
        ),
        (f"regexp_replace({hex_digits}, {uuid_regex_args})", in_credential_context),
        (
            f"left({alnum_chars}, 4 + {randint_sql('length', 8)}) || '!' || right({hex_digits}, 4)",
            in_credential_context,
        ),
        (f"array_join({terms}, {choice_sql('joint', ('_', '-', '/'))})", "false"),
        (f"replace(initcap(array_join({terms}, ' ')), ' ', '')", "false"),
        (f"upper(array_join({terms}, '_'))", "false"),
        (f"array_join({terms}, '/') || '/' || {randint_sql('page', 100_000)}", "false"),
        (
            f"array({pseudo_word}, initcap({pseudo_word}), upper({pseudo_word}))[{randint_sql('case', 3)}]",
            "false",
        ),
        (
            f"left(translate({hex_digits}, 'abcdef', '048259'), 16 + {randint_sql('length', 4)})",
            "false",
        ),
        (f"'your_' || {choice_sql('term', DICTIONARY)} || '_goes_here'", "false"),
        (
            f"repeat({choice_sql('filler', 'xX0*-')}, 16 + {randint_sql('length', 40)})",
            "false",
        ),
    ]
    value_cases = " ".join(
        f"WHEN {template_id} THEN named_struct('value', {value}, 'is_secret', {is_secret})"
        for template_id, (value, is_secret) in enumerate(templates)
    )
    prefix_cases = " ".join(
        f"WHEN '{context}' THEN {choice_sql('text', prefixes)}"
        for context, prefixes in _CONTEXT_PREFIXES.items()
    )
    return (
        spark.range(0, n_rows, numPartitions=1)
        .selectExpr(
            "id",
            f"{choice_sql('lead', [*_CONTEXT_PREFIXES])} AS lead",
            f"{choice_sql('path', _PATHS)} AS path",
        )
        .selectExpr(
            f"inline(array(CASE {randint_sql('kind', len(templates))} {value_cases} END))",
            f"CASE lead {prefix_cases} END AS before",
            f"{choice_sql('tail', _CONTEXT_SUFFIXES)} AS after",
            "path",
        )
    )
