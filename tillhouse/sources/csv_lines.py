"""Parse CSV lines in the JVM using each file's own header.

Spark's CSV reader maps the columns of all files by position, so a column inserted in the
middle of a later export would silently shift values. This module joins each line to its file's
header instead, and a file of any size can be parsed in parallel across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.text import is_blank_sql, matches_sql, parse_sql, sql_text
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.frames import Columns, with_computed_columns
from tillhouse.sources.sizes import with_accurate_size, repartition_small_input

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_BODY}"[^,]*+|[^",][^,]*+|'
_NEXT_FIELD = rf"\G({_FIELD}),"
_QUOTED_PARTS = rf'(?s)\A"({_QUOTED_BODY})"(.*)'


def extract_csv_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``, ``header_line`` and ``record_count``."""
    file_stats = lines.groupBy("file_path").agg(
        expr("min(line_no) AS header_line"),
        expr("min_by(line_text, line_no) AS first_line"),
        expr(f"count_if(NOT {is_blank_sql('line_text')}) AS filled_lines"),
    )
    is_header_blank = is_blank_sql("first_line")
    return file_stats.selectExpr(
        "file_path",
        "header_line",
        f"IF({is_header_blank}, array(), {_fields_sql('first_line')}) AS header",
        f"filled_lines - IF({is_header_blank}, 0, 1) AS record_count",
    )


def split_csv(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines to their file's header and add ``is_record``, ``fields`` and ``layout_error``."""
    all_quotes_closed = matches_sql("concat(line_text, ',')", f"(?:(?:{_FIELD}),)*+")
    split_lines = with_computed_columns(
        lookup_join(repartition_small_input(lines), headers, ["file_path"], "inner"),
        {
            "is_record": f"line_no > header_line AND NOT {is_blank_sql('line_text')}",
            "fields": _fields_sql("line_text"),
            "_unclosed": f"""contains(line_text, '"') AND NOT {all_quotes_closed}""",
        },
    )
    return split_lines.selectExpr(
        "*",
        """CASE WHEN _unclosed THEN 'unclosed quote'
                WHEN size(fields) < size(header) THEN 'fewer fields than the header'
           END AS layout_error""",
    )


def decode_csv(
    lines: DataFrame, schema: Columns, header_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_record``, the typed ``schema`` columns and ``error`` (null for valid lines).

    Empty and missing fields become null; fields beyond the header length are dropped. ``header``
    is populated only on header lines. Columns are matched by name, or by ``header_names`` if
    given. Values of unmatched header columns are collected in the ``other_fields`` map.
    """
    expected_names = f"CAST(array({', '.join(map(sql_text, header_names or schema))}) AS array<string>)"
    indices_template = "transform({}, name -> int(array_position(header, name)) - 1)"
    headers = extract_csv_headers(lines).selectExpr(
        "file_path",
        "header_line",
        "header",
        f"{indices_template.format(expected_names)} AS _places",
        f"array_except(header, {expected_names}) AS _others",
    )
    headers = headers.selectExpr(
        "*", f"{indices_template.format('_others')} AS _other_places"
    )
    raw_exprs = {
        name: f"nullif(get(fields, _places[{index}]), '')"
        for index, name in enumerate(schema)
    }
    typed_exprs = {
        name: parse_sql(raw_exprs[name], data_type)
        for name, data_type in schema.items()
    }
    parsed_lines = with_computed_columns(
        split_csv(lines, with_accurate_size(headers)), typed_exprs
    )
    type_error_cases = " ".join(
        f"WHEN {raw_exprs[name]} IS NOT NULL AND `{name}` IS NULL THEN '{name} is no {data_type}'"
        for name, data_type in schema.items()
        if data_type != "string"
    )
    return parsed_lines.selectExpr(
        *(f"`{name}`" for name in [*lines.columns, "is_record", *schema]),
        f"CASE WHEN layout_error IS NOT NULL THEN layout_error {type_error_cases} END AS error",
        "IF(line_no = header_line, header, NULL) AS header",
        """IF(size(_others) = 0, NULL, map_from_arrays(_others,
               transform(_other_places, _place -> nullif(get(fields, _place), ''))))
           AS other_fields""",
    )


def _fields_sql(line_expr: str) -> str:
    """Build SQL that splits a line into unquoted fields, stopping at any unclosed quote."""
    quoted_pattern = sql_text(_QUOTED_PARTS)
    unquoted = f"""concat(replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"'),
                          regexp_extract(field, {quoted_pattern}, 2))"""
    raw_fields = (
        f"regexp_extract_all(concat({line_expr}, ','), {sql_text(_NEXT_FIELD)}, 1)"
    )
    return f"""IF(contains({line_expr}, '"'),
                  transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field)),
                  split({line_expr}, ','))"""
