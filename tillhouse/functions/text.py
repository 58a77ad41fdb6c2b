"""Spark SQL fragments for strictly parsing text into typed values.

Spark's casts are lenient: they trim whitespace and accept ``2026`` as a date or ``1d`` as a
number. A loader must reject such values, so each cast here is guarded by a regex.
"""

from __future__ import annotations

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME = _DATE + r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_PATTERNS = {
    "boolean": r"true|false",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "date": _DATE,
    "timestamp": _LOCAL_TIME + _ZONE,
}

# The types that can be inferred from text, most specific first.
DETECTABLE_TYPES = tuple(_PATTERNS)


def sql_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def matches_sql(text: str, pattern: str) -> str:
    """Return SQL that checks whether ``text`` fully matches the regex ``pattern``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {sql_text(anchored)})"


def is_blank_sql(text: str) -> str:
    """Return SQL that checks whether ``text`` is empty or contains only spaces and tabs."""
    # The comparison short-circuits on the first byte for nearly every line, avoiding a copy.
    return f"({text} < '!' AND btrim({text}, ' \\t') = '')"


def parse_sql(text: str, data_type: str) -> str:
    """Return SQL that parses ``text`` as ``data_type``, yielding null for invalid values."""
    if data_type == "string":
        return text
    is_valid = matches_sql(text, _PATTERNS[data_type])
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type == "double":
        is_valid += f" AND abs({cast_expr}) < double('inf')"
    cases = f"WHEN {is_valid} THEN {cast_expr}"
    if data_type == "timestamp":
        utc_cast_expr = f"try_cast(concat({text}, 'Z') AS timestamp)"
        cases += f" WHEN {matches_sql(text, _LOCAL_TIME)} THEN {utc_cast_expr}"
    return f"(CASE {cases} END)"


def detect_type_sql(text: str, candidates: tuple[str, ...] = DETECTABLE_TYPES) -> str:
    """Return SQL that names the first candidate type ``text`` parses as, or ``'string'``."""
    cases = " ".join(
        f"WHEN {parse_sql(text, t)} IS NOT NULL THEN '{t}'" for t in candidates
    )
    return f"(CASE {cases} ELSE 'string' END)"


def common_type_sql(types: str) -> str:
    """Return SQL for the common supertype of the distinct type names in the array ``types``."""
    return f"""(CASE WHEN size({types}) = 1 THEN {types}[0]
                     WHEN sort_array({types}) = array('bigint', 'double') THEN 'double'
                     ELSE 'string' END)"""
