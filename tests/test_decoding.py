"""Tests for the decoders against Python references, using synthetic, deliberately malformed lines."""

from __future__ import annotations

import json
import re
from datetime import UTC, date, datetime
from random import Random

import pytest

from tests.support import at, row_multiset, create_df, records
from tillhouse.functions.text import parse_sql, sql_text
from tillhouse.sources.csv_lines import decode_csv
from tillhouse.sources.json_lines import decode_json, with_json_keys, with_json_types

NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)
VALID_VALUES = {
    "bigint": {
        "7": 7,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    },
    "double": {"1": 1.0, "-.5": -0.5, "5.": 5.0, "+1.5E-2": 0.015},
    "boolean": {"true": True, "false": False},
    "date": {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
    "timestamp": {
        "2026-03-01T12:00:00Z": NOON,
        "2026-03-01 12:00:00": NOON,
        "2026-03-01T17:30:00+05:30": NOON,
        "2026-03-01 04:00:00.000001-08:00": NOON.replace(microsecond=1),
    },
}
INVALID_VALUES = {
    "bigint": ["1.0", "1e3", " 1", "1\n", str(2**63), "٣", "0x1"],
    "double": ["NaN", "Infinity", "1e999", "1d", "1f", "1,5", ".", "1 ", "0x1p3"],
    "boolean": ["True", "t", "1", "yes"],
    "date": ["2026", "2026-3-1", "2025-02-29", "2026-03-01T00:00:00", "0000-01-01"],
    "timestamp": [
        *(
            "2026-03-01",
            "2026-03-01T12:00",
            "2026-03-01T24:00:00",
            "2026-03-01T23:59:60",
        ),
        *(
            "2026-02-30T12:00:00",
            "2026-03-01T12:00:00.1234567",
            "2026-03-01T12:00:00+0530",
        ),
    ],
}


@pytest.mark.parametrize("data_type", VALID_VALUES)
def test_parse_sql_accepts_only_strict_formats(spark, data_type):
    expected = VALID_VALUES[data_type] | dict.fromkeys(["", *INVALID_VALUES[data_type]])
    texts_df = create_df(spark, "text string", [(text,) for text in expected])
    parsed = records(
        texts_df.selectExpr("text", f"{parse_sql('text', data_type)} AS value")
    )
    assert {row["text"]: row["value"] for row in parsed} == expected


def test_sql_literal_preserves_special_characters(spark):
    text = "it's \\' \"${env:HOME}\" \\u0041 \n%_"
    assert spark.range(1).selectExpr(sql_text(text)).first()[0] == text


def _reject_json_constant(constant):
    raise ValueError(constant)


def _reference_parse_object(line: str) -> dict | None:
    try:
        record = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=_reject_json_constant
        )
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def _reference_decode(line: str) -> tuple | None:
    if (record := _reference_parse_object(line)) is None:
        return None
    values = [record.get(key) for key in ("a", "A", "n")]
    if any(isinstance(value, dict | list) for value in values):
        return None
    lower, upper, number = (json.dumps(v) if isinstance(v, bool) else v for v in values)
    if number is not None and not re.fullmatch(r"[+-]?[0-9]+", number):
        return None
    return lower, upper, None if number is None else int(number)


def _generate_mutations(seeds: list[str], alphabet: str, count: int) -> list[str]:
    rng, lines = Random(5), list(seeds)
    while len(lines) < count:
        line = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", *alphabet])
            num_removed = rng.randint(0, 1)
            line = line[:position] + inserted + line[position + num_removed :]
        lines.append(line)
    return lines


def test_json_decoding_matches_python_reference(spark):
    seeds = [
        '{"a": "x", "A": 1.50, "n": 3}',
        '{"a":-0,"n":"+4","z":{"a":[1,"]"]}}',
        r'{"a":"{\"not\": 1e3}\\","A":true,"n":null}',
        '{"a":1E2,"A":"[é\U0001f600","a":1e999}',
        '{"a":{"b":1}}',
        ' {"A":[]}\t',
        *(
            '{"a":1}{"a":2}',
            '{"a":1},{"a":2}',
            '{"a":1}]',
            '{"a":1},{"#end-of-line#":"1"}]',
        ),
        *("{'a':1}", '{"z":NaN}', '[{"a":1}]', "null", "{}", ""),
    ]
    long_line = json.dumps({"z": 'é"\\' * 50_000, "a": 2.5})
    texts = [long_line, *_generate_mutations(seeds, '{}[]",:\\ 0.e-', 4000)]
    lines_df = create_df(spark, "text string", [(text,) for text in texts])
    fields = {"lower": "string", "upper": "string", "n": "bigint"}
    for row in records(
        decode_json(lines_df, "text", fields, {"lower": "a", "upper": "A"})
    ):
        decoded = None if row["error"] else (row["lower"], row["upper"], row["n"])
        assert decoded == _reference_decode(row["text"]), row["text"]
    for row in records(with_json_types(with_json_keys(lines_df, "text"), "text")):
        if (record := _reference_parse_object(row["text"])) is None:
            assert row["json_keys"] is None and row["json_types"] is None, row["text"]
        else:
            assert set(row["json_keys"]) == set(record), row["text"]
            assert sorted(entry["key"] for entry in row["json_types"]) == sorted(record)


def test_json_decoding_handles_long_and_deeply_nested_values(spark):
    values = [
        """concat('"[', repeat('x', 21000000), '"')""",
        "concat('0.', repeat('1', 2000))",
        """concat('"x","z":', repeat('[', 2000), repeat(']', 2000))""",
    ]
    lines_df = spark.range(1).selectExpr(
        f"explode(array({', '.join(values)})) AS value"
    )
    lines_df = lines_df.selectExpr("""concat('{"a":', value, '}') AS text""")
    decoded_df = decode_json(lines_df, "text", {"a": "string"}).selectExpr(
        "length(a)", "error"
    )
    assert set(row_multiset(decoded_df)) == {
        (21_000_001, None),
        (2002, None),
        (1, None),
    }


def test_json_keys_and_types_include_only_top_level_fields(spark):
    line = """{"int": 1, "big": 9223372036854775808, "real": 1.0, "quoted": "1", "yes": true,
        "word": "true", "day": "2026-03-01", "nested": {"inner": 1}, "int": null}"""
    lines_df = create_df(spark, "text string", [(line,), (line + "x",)])
    valid_row, malformed_row = records(with_json_types(lines_df, "text"))
    assert sorted(
        (entry["key"], entry["data_type"]) for entry in valid_row["json_types"]
    ) == [
        *(("big", "double"), ("day", "date"), ("int", None), ("nested", "string")),
        *(
            ("quoted", "string"),
            ("real", "double"),
            ("word", "string"),
            ("yes", "boolean"),
        ),
    ]
    assert malformed_row["json_types"] is None
    valid_row, malformed_row = records(with_json_keys(lines_df, "text"))
    assert "nested" in valid_row["json_keys"] and "inner" not in valid_row["json_keys"]
    assert malformed_row["json_keys"] is None


def _reference_split_csv(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "after quote"
        elif state != "quoted" and character == ",":
            fields.append("")
            state = "start"
        elif state == "start" and character == '"':
            state = "quoted"
        else:
            fields[-1] += character
            is_escaped_quote = state == "after quote" and character == '"'
            state = "quoted" if state == "quoted" or is_escaped_quote else "plain"
    return None if state == "quoted" else fields


def test_csv_decoding_matches_python_reference(any_spark):
    seeds = [
        'x,"y, ""z""",w',
        ',"",',
        'a"b, c ,"",surplus',
        "é, ,\\",
        '"""",",",""""""',
    ]
    texts = [
        "c,b,c",
        'long,"' + 'a"",' * 50_000 + '",x',
        *_generate_mutations(seeds, '",x ', 2000),
    ]
    lines_df = create_df(
        any_spark, "landing_lines", [("f", n, t, at(1)) for n, t in enumerate(texts, 1)]
    )
    decoded_df = decode_csv(
        lines_df, {"absent": "string", "b": "string", "c": "string"}
    )
    rows = records(decoded_df.filter("is_record"))
    assert len(rows) == len(texts) - 1
    for row in rows:
        fields = _reference_split_csv(row["line_text"]) or []
        expected = (
            (None, fields[1] or None, fields[0] or None) if len(fields) >= 3 else None
        )
        actual = None if row["error"] else (row["absent"], row["b"], row["c"])
        assert actual == expected, row["line_text"]
