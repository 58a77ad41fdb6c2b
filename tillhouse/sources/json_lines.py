"""Strict decoding of JSON lines in the JVM.

``from_json`` alone is too permissive for a loader that counts bad lines: it ignores text after
the first value, skips some syntax errors, reformats numbers that it reads as strings, and cannot
distinguish a nested value from a string that looks like one. This module handles those cases.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.text import detect_type_sql, parse_sql, sql_text
from tillhouse.sources.frames import Columns, with_computed_columns

NOT_AN_OBJECT_ERROR = "not exactly one JSON object"

# Accept only standard JSON, with no limit on value length or nesting depth.
_NO_LIMIT = f"'{2**31 - 1}'"
_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', {_NO_LIMIT}, 'maxNumLen', {_NO_LIMIT}, 'maxNestingDepth', {_NO_LIMIT},
    'columnNameOfCorruptRecord', 'corrupt')"""
_SENTINEL_KEY = "#end-of-line#"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({_NUMBER})(?!\s*:)'
_NEXT_STRING = rf'\G([^"]*+)"({_STRING_BODY})"'
# The parser rejects keys over 50,000 bytes, and Spark has no option to raise that limit.
_MAX_KEY_LENGTH = 12_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_PRESERVED_STRING = rf'"{_CHARACTER}{{0,{_MAX_KEY_LENGTH}}}+"|"{_STRING_BODY}"(?!\s*+:)'
_NEXT_LONG_KEY = rf'\G((?:[^"]++|{_PRESERVED_STRING})*+"{_CHARACTER}{{{_MAX_KEY_LENGTH}}}+){_CHARACTER}*+"'
# Matches text that may come from a nested value or a reformatted number rather than a JSON string.
_AMBIGUOUS_VALUE = r'\A(?:[\[{"]|-?\d++\.\d|0\z)'


def decode_json(
    lines: DataFrame,
    json_column: str,
    fields: Columns,
    key_overrides: Mapping[str, str] | None = None,
    nested_as_text: bool = False,
) -> DataFrame:
    """Parse ``json_column`` into typed ``fields`` and add ``error``, which is null for good lines.

    A field's JSON key is its name unless set in ``key_overrides``. Missing keys become null and
    unknown keys are ignored. Nested values are errors, except in string fields when
    ``nested_as_text`` is set.
    """
    json_keys = {name: (key_overrides or {}).get(name, name) for name in fields}
    raw_columns = {name: f"_raw{index}" for index, name in enumerate(fields)}
    string_fields = [
        name for name, data_type in fields.items() if data_type == "string"
    ]
    tagged_columns = {
        name: f"_tagged{index}" for index, name in enumerate(string_fields)
    }

    df = _with_parsed_object(lines, json_column, _string_struct_ddl(json_keys.values()))
    df = df.selectExpr("*", _struct_to_columns_sql("_object", raw_columns.values()))
    # Reparse only the rare lines that contain an ambiguous value.
    ambiguity_checks = [
        f"{raw_columns[name]} RLIKE {sql_text(_AMBIGUOUS_VALUE)}"
        for name in string_fields
    ]
    tagged_schema = sql_text(
        _string_struct_ddl(f"s{json_keys[name]}" for name in string_fields)
    )
    parse_tagged_sql = f"from_json({_tagged(json_column)}, {tagged_schema}, {_OPTIONS})"
    reparse_sql = (
        f"IF({' OR '.join(ambiguity_checks) or 'false'}, {parse_tagged_sql}, NULL)"
    )
    df = df.selectExpr(
        "*", _struct_to_columns_sql(reparse_sql, tagged_columns.values())
    )

    field_expressions = {
        name: parse_sql(raw_columns[name], data_type)
        for name, data_type in fields.items()
    }
    for name in string_fields:
        nested_value_sql = raw_columns[name] if nested_as_text else "NULL"
        field_expressions[
            name
        ] = f"""CASE WHEN {tagged_columns[name]} IS NULL THEN {raw_columns[name]}
                                WHEN left({tagged_columns[name]}, 1) = 's' THEN {raw_columns[name]}
                                WHEN left({tagged_columns[name]}, 1) IN ('[', '{{') THEN {nested_value_sql}
                                ELSE {tagged_columns[name]} END"""
    df = with_computed_columns(df, field_expressions)
    type_mismatch_cases = " ".join(
        f"WHEN {raw_columns[name]} IS NOT NULL AND `{name}` IS NULL THEN '{name} is no {data_type}'"
        for name, data_type in fields.items()
    )
    error_sql = f"CASE WHEN _object IS NULL THEN '{NOT_AN_OBJECT_ERROR}' {type_mismatch_cases} END AS error"
    return df.selectExpr(
        *(f"`{name}`" for name in [*lines.columns, *fields]), error_sql
    )


def with_json_keys(lines: DataFrame, json_column: str) -> DataFrame:
    """Add the top-level keys as ``json_keys``, or null if the line is not a single JSON object."""
    parsed_df = _with_parsed_object(lines, json_column, "map<string, string>")
    return parsed_df.selectExpr(*lines.columns, "map_keys(_object) AS json_keys")


def with_json_types(lines: DataFrame, json_column: str) -> DataFrame:
    """Add ``json_types``, an array of each top-level ``key`` and its inferred ``data_type``.

    Null values have a null type, and the array is null if the line is not a single JSON object.
    For duplicate keys, the last value is used.
    """
    data_type_sql = f"""CASE WHEN e.value IS NULL THEN NULL
        WHEN left(e.value, 1) = 's'
            THEN {detect_type_sql("substr(e.value, 2)", ("date", "timestamp"))}
        WHEN left(e.value, 1) IN ('t', 'f') THEN 'boolean'
        WHEN left(e.value, 1) IN ('[', '{{') THEN 'string'
        WHEN {parse_sql("e.value", "bigint")} IS NOT NULL THEN 'bigint'
        ELSE 'double' END"""
    tagged_df = with_computed_columns(lines, {"_tagged": _tagged(json_column)})
    parsed_df = _with_parsed_object(
        tagged_df, "_tagged", "map<string, string>"
    ).selectExpr(
        "*",
        "reverse(map_entries(_object)) AS _entries",
        "reverse(map_keys(_object)) AS _keys",
    )
    return parsed_df.selectExpr(
        *lines.columns,
        f"""transform(
            filter(_entries, (e, i) -> array_position(_keys, e.key) = i + 1),
            e -> named_struct('key', substr(e.key, 2), 'data_type', {data_type_sql})) AS json_types""",
    )


def _with_parsed_object(
    lines: DataFrame, json_column: str, object_type: str
) -> DataFrame:
    """Add the parsed line as ``_object``, or null if the line is not a single JSON object.

    The line is wrapped in an array, followed by a sentinel element holding its checksum. Trailing
    text or a truncated line prevents the sentinel from parsing intact.
    Keys that are too long for the parser are truncated and end in an ellipsis.
    """
    checksum_sql = f"CAST(crc32(CAST({json_column} AS BINARY)) AS STRING)"
    truncate_keys_sql = f"""regexp_replace({json_column}, {sql_text(_NEXT_LONG_KEY)}, {sql_text('$1…"')})"""
    line_sql = f"IF(octet_length({json_column}) > {4 * _MAX_KEY_LENGTH}, {truncate_keys_sql}, {json_column})"
    wrapped_sql = f"""concat('{{"pair":[', {line_sql}, ',{{"{_SENTINEL_KEY}":"', {checksum_sql}, '"}}]}}')"""
    wrapper_schema = sql_text(f"pair array<{object_type}>, corrupt string")
    is_valid_sql = f"""_frame.corrupt IS NULL AND size(_frame.pair) = 2
                 AND get(_frame.pair, 1)['{_SENTINEL_KEY}'] = {checksum_sql}"""
    parsed_df = with_computed_columns(
        lines, {"_frame": f"from_json({wrapped_sql}, {wrapper_schema}, {_OPTIONS})"}
    )
    return parsed_df.selectExpr(
        "*", f"IF({is_valid_sql}, get(_frame.pair, 0), NULL) AS _object"
    )


def _tagged(json_column: str) -> str:
    """Build SQL that prefixes each JSON string and key with ``s`` and quotes each number.

    When parsed as strings, the values keep their exact text, and the first character identifies
    the original JSON type.
    """
    string_replacement = sql_text('$1"s$2"')
    number_replacement = sql_text('$1"$2"')
    tag_strings_sql = (
        f"regexp_replace({json_column}, {sql_text(_NEXT_STRING)}, {string_replacement})"
    )
    return f"regexp_replace({tag_strings_sql}, {sql_text(_NEXT_NUMBER)}, {number_replacement})"


def _string_struct_ddl(keys: Iterable[str]) -> str:
    escaped_keys = (key.replace("`", "``") for key in [*keys, _SENTINEL_KEY])
    return f"struct<{', '.join(f'`{key}`: string' for key in escaped_keys)}>"


def _struct_to_columns_sql(struct_sql: str, column_names: Iterable[str]) -> str:
    """Build SQL that expands a ``_string_struct_ddl`` struct into columns.

    Fields are matched by position because keys may differ only in case.
    """
    return (
        f"inline_outer(array({struct_sql})) AS ({', '.join([*column_names, '_end'])})"
    )
