"""DuckDB reference SQL for the ingestion queries, excluding error messages."""

from __future__ import annotations

from collections.abc import Mapping

from tillhouse.tables import CUSTOMER_FIELDS, INVENTORY_FIELDS, ORDER_FIELDS, POS_FIELDS

_ALL_CUSTOMER_FIELDS = {
    **{name: dtype for name, dtype in CUSTOMER_FIELDS.items() if dtype == "string"},
    "membership_tier": "string",
    "loyalty_points": "bigint",
    "updated_at": "timestamp",
}
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_TYPE_PATTERNS = {
    "boolean": "true|false",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": _TIMESTAMP_PATTERN + r"(Z|[+-]\d\d:\d\d)?",
}
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_NOT_BLANK = r"NOT regexp_full_match(line_text, '[ \t]*')"


def _safe_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    cast_expr = f"TRY_CAST({expr} AS {dtype})"
    if dtype == "timestamp":
        with_timezone = f"if(regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}'), {expr} || 'Z', {expr})"
        cast_expr = f"TRY_CAST({with_timezone} AS TIMESTAMPTZ)"
    finite_check = f" AND isfinite({cast_expr})" if dtype == "double" else ""
    return f"if(regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}'){finite_check}, {cast_expr}, NULL)"


def _folder(name: str, suffixes: str = "csv|json") -> str:
    pattern = rf"(?s)({name})/.*\.({suffixes})"
    return (
        f"(SELECT * FROM landing_lines WHERE regexp_full_match(file_path, '{pattern}'))"
    )


def _json_key(name: str) -> str:
    return "timestamp" if name == "event_timestamp" else name


def _json_objects_sql(lines: str, json_column: str = "line_text") -> str:
    valid_json = f"if(json_valid({json_column}), {json_column}, 'null')"
    return f"(SELECT *, if(json_type({valid_json}) = 'OBJECT', {json_column}, NULL) AS doc FROM {lines})"


def json_records_sql(
    lines: str, fields: Mapping[str, str], json_column: str = "line_text"
) -> str:
    """Build SQL that parses JSON lines into typed ``fields`` and adds an ``is_bad`` flag."""
    paths = {name: f"'$.{_json_key(name)}'" for name in fields}
    casts = {
        n: _safe_cast_sql(f"json_extract_string(doc, {paths[n]})", t)
        for n, t in fields.items()
    }
    has_type_mismatch = " OR ".join(
        f"""json_type(doc, {path}) IN ('OBJECT', 'ARRAY')
            OR (json_type(doc, {path}) <> 'NULL' AND {casts[name]} IS NULL)"""
        for name, path in paths.items()
    )
    columns = ", ".join(f"{expr} AS {name}" for name, expr in casts.items())
    return f"""(SELECT *, {columns}, (doc IS NULL OR {has_type_mismatch}) IS TRUE AS is_bad
        FROM {_json_objects_sql(lines, json_column)})"""


def _csv_lines_sql(lines: str) -> str:
    return f"""(WITH cut AS (
            SELECT *, regexp_full_match(line_text || ',', '(({_CSV_FIELD_PATTERN}),)*') AS closed,
                [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                 FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS cells
            FROM {lines})
        SELECT *, row_number() OVER w = 1 AS is_header,
            first_value(if({_NOT_BLANK}, cells, [])) OVER w AS names
        FROM cut WINDOW w AS (PARTITION BY file_path ORDER BY line_no))"""


def _csv_records_sql(lines: str, fields: Mapping[str, str]) -> str:
    raw_values = {
        name: f"nullif(cells[list_position(names, '{name}')], '')" for name in fields
    }
    casts = {
        name: _safe_cast_sql(raw_values[name], dtype) for name, dtype in fields.items()
    }
    has_type_mismatch = " OR ".join(
        f"({raw_values[n]} IS NOT NULL AND {casts[n]} IS NULL)" for n in fields
    )
    columns = ", ".join(f"{expr} AS {name}" for name, expr in casts.items())
    return f"""(SELECT *, {columns}, NOT closed OR len(cells) < len(names) OR {has_type_mismatch} AS is_bad
        FROM {_csv_lines_sql(lines)} WHERE NOT is_header AND {_NOT_BLANK})"""


def _loaded_rows_sql(records: str, fields: Mapping[str, str]) -> str:
    return f"""SELECT file_path, line_no, {", ".join(fields)}, landed_at AS ingestion_timestamp
        FROM {records}
        QUALIFY NOT is_bad AND count(*) FILTER (is_bad) OVER (PARTITION BY file_path) <= 100"""


_RECORDS = {
    "pos": json_records_sql(f"(FROM {_folder('pos')} WHERE {_NOT_BLANK})", POS_FIELDS),
    "ecommerce": json_records_sql(
        f"(FROM {_folder('ecommerce')} WHERE {_NOT_BLANK})", ORDER_FIELDS
    ),
    "crm": _csv_records_sql(_folder("crm"), _ALL_CUSTOMER_FIELDS),
    "erp": _csv_records_sql(_folder("erp"), INVENTORY_FIELDS),
}
_ALL_RECORDS = " UNION ALL ".join(
    f"SELECT file_path, line_no, line_text, is_bad FROM {records}"
    for records in _RECORDS.values()
)
TARGETS = """(VALUES ('pos', 'stg_pos_transactions'), ('ecommerce', 'stg_ecommerce_orders'),
    ('crm', 'stg_crm_customers'), ('erp', 'stg_erp_inventory')) AS targets(folder, target_table)"""
FILES = f"""(
    WITH landed AS (SELECT file_path, min(landed_at) AS landed_at FROM landing_lines GROUP BY ALL),
    counted AS (
        SELECT file_path, landed_at, target_table, count(*) FILTER (NOT is_bad) AS good_lines,
            count(*) FILTER (is_bad) AS bad_lines
        FROM landed
        LEFT JOIN {TARGETS} ON folder = split_part(file_path, '/', 1)
            AND (file_path LIKE '%.csv' OR file_path LIKE '%.json')
        LEFT JOIN ({_ALL_RECORDS}) USING (file_path)
        GROUP BY ALL)
    SELECT *, if(bad_lines > 100, 0, good_lines) AS rows_loaded,
        CASE WHEN target_table IS NULL THEN 'SKIPPED' WHEN bad_lines > 100 THEN 'FAILED'
             WHEN good_lines = 0 THEN 'EMPTY' ELSE 'LOADED' END AS status
    FROM counted)"""

LOAD_POS_JSON = _loaded_rows_sql(_RECORDS["pos"], POS_FIELDS)

LOAD_ECOMMERCE_JSON = _loaded_rows_sql(_RECORDS["ecommerce"], ORDER_FIELDS)

LOAD_CRM_CSV = _loaded_rows_sql(_RECORDS["crm"], _ALL_CUSTOMER_FIELDS)

LOAD_ERP_CSV = _loaded_rows_sql(_RECORDS["erp"], INVENTORY_FIELDS)

INGEST_FEEDS = (
    f"SELECT file_path, target_table, status, rows_loaded, bad_lines FROM {FILES}"
)

INGEST_RESUME = f"""
WITH loaded AS (
    SELECT target_table, rows_loaded,
        if(landed_at < TIMESTAMPTZ '2026-03-03 00:00:00+00', 1, 2) AS loaded_in
    FROM {FILES} WHERE status = 'LOADED'),
runs AS (SELECT unnest([1, 2, 3]) AS run_no, target_table FROM {TARGETS})
SELECT run_no, target_table, count(*) FILTER (loaded_in = run_no) AS files_loaded,
    sum(if(loaded_in = run_no, rows_loaded, 0))::BIGINT AS rows_added,
    sum(if(loaded_in <= run_no, rows_loaded, 0))::BIGINT AS table_rows
FROM runs LEFT JOIN loaded USING (target_table) GROUP BY ALL"""

LOAD_JSON_INFERRED = f"""
WITH docs AS MATERIALIZED (
    SELECT doc FROM {_json_objects_sql(_folder("loyalty", "json"))} WHERE {_NOT_BLANK}
    QUALIFY doc IS NOT NULL AND count(*) FILTER (doc IS NULL) OVER (PARTITION BY file_path) <= 100),
entries AS (
    SELECT e.key, nullif(e.type, 'NULL') AS kind, json_extract_string(e.value, '$') AS content
    FROM docs, json_each(doc) e)
SELECT key AS column_name,
    CASE WHEN count(kind) = 0 THEN 'string'
         WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
         WHEN bool_and(kind IN ('BIGINT', 'UBIGINT'))
             AND count({_safe_cast_sql("content", "bigint")}) = count(kind) THEN 'bigint'
         WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
         WHEN count({_safe_cast_sql("content", "date")}) = count(kind) THEN 'date'
         WHEN count({_safe_cast_sql("content", "timestamp")}) = count(kind) THEN 'timestamp'
         ELSE 'string' END AS data_type,
    count(kind) AS filled_rows, (SELECT count(*) FROM docs) - count(kind) AS null_rows
FROM entries GROUP BY key"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({_safe_cast_sql('content', dtype)}) = count(content) THEN '{dtype}'"
    for dtype in _TYPE_PATTERNS
)

INFER_CSV_SCHEMAS = f"""
WITH spread AS (
    SELECT *, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM {_csv_lines_sql(_folder("crm|erp", "csv"))}),
contents AS (
    SELECT file_path, column_no, column_name,
        if(NOT is_header AND {_NOT_BLANK} AND closed AND len(cells) >= len(names),
           nullif(cells[column_no], ''), NULL) AS content
    FROM spread)
SELECT file_path, column_no::INT AS column_no, column_name,
    CASE WHEN count(content) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END AS data_type,
    count(content) AS value_count
FROM contents GROUP BY file_path, column_no, column_name"""

_COMPATIBLE_TYPES = ", ".join(
    f"if({_safe_cast_sql('content', t)} IS NULL, '', '{t}')" for t in _TYPE_PATTERNS
)

# The recursive CTE processes each feed's files in arrival order; ``known`` accumulates the schema.
LOAD_CSV_INFERRED = f"""
WITH RECURSIVE cut AS MATERIALIZED (
    SELECT *, NOT closed OR len(cells) < len(names) AS torn,
        NOT is_header AND {_NOT_BLANK} AS counts
    FROM {_csv_lines_sql(_folder("crm|erp"))}),
cells AS MATERIALIZED (
    SELECT *, ['string', {_COMPATIBLE_TYPES}] AS fits
    FROM (SELECT file_path, line_no, name,
            if(counts AND NOT torn, nullif(cells[list_position(names, name)], ''), NULL) AS content
        FROM (SELECT *, unnest(list_distinct(names)) AS name FROM cut) WHERE name <> '')),
brought AS (
    SELECT file_path, list({{'name': name, 'kind': kind, 'added_by': file_path}}) AS detected
    FROM (SELECT file_path, name,
            CASE WHEN count(content) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END kind
        FROM cells GROUP BY ALL)
    GROUP BY ALL),
shapes AS (
    SELECT file_path, list({{'torn': torn, 'filled': filled, 'lines': lines}}) AS shapes
    FROM (SELECT file_path, torn, filled, count(*) AS lines
        FROM (SELECT file_path, torn, coalesce(
                list({{'name': name, 'fits': fits}} ORDER BY name) FILTER (content NOT NULL),
                []) AS filled
            FROM cut LEFT JOIN cells USING (file_path, line_no) WHERE counts
            GROUP BY file_path, line_no, torn)
        GROUP BY ALL)
    GROUP BY ALL),
files AS MATERIALIZED (
    SELECT split_part(file_path, '/', 1) AS feed, coalesce(detected, []) AS detected, shapes,
        row_number() OVER (PARTITION BY feed ORDER BY landed_at, file_path) AS turn
    FROM (SELECT file_path, min(landed_at) AS landed_at FROM cut GROUP BY ALL)
    JOIN shapes USING (file_path) LEFT JOIN brought USING (file_path)),
steps(feed, turn, known, loaded) AS (
    SELECT feed, 0::BIGINT, detected[:0], shapes[:0] FROM files WHERE turn = 1
    UNION ALL
    SELECT feed, turn, if(loads, known || added, known), if(loads, loaded || good, loaded)
    FROM (
        SELECT *, len(good) > 0 AND
            list_sum([s.lines FOR s IN shapes]) - list_sum([s.lines FOR s IN good]) <= 100 AS loads
        FROM (
            SELECT f.feed, f.turn, known, loaded, shapes,
                [d FOR d IN detected IF NOT list_contains([k.name FOR k IN known], d.name)] added,
                [s FOR s IN shapes IF NOT s.torn AND len(flatten([
                    [1 FOR k IN known IF k.name = v.name AND NOT list_contains(v.fits, k.kind)]
                    FOR v IN s.filled])) = 0] AS good
            FROM steps JOIN files f ON f.feed = steps.feed AND f.turn = steps.turn + 1))),
ended AS (
    SELECT feed, loaded, unnest(known) AS c
    FROM (FROM steps QUALIFY turn = max(turn) OVER (PARTITION BY feed)))
SELECT feed, c.name AS column_name, c.kind AS data_type, c.added_by,
    sum(if(list_contains([v.name FOR v IN s.filled], c.name), s.lines, 0))::BIGINT AS filled_rows,
    sum(s.lines)::BIGINT - filled_rows AS null_rows
FROM (SELECT feed, c, unnest(loaded) AS s FROM ended) GROUP BY 1, 2, 3, 4"""


def _evolved_feed_sql(
    folder: str,
    fields: Mapping[str, str],
    new_field: str,
    table: str,
    *id_and_amount: str,
) -> str:
    lines = f"FROM {_folder(folder)} QUALIFY {_NOT_BLANK}"
    file_landed_at = "min(landed_at) OVER (PARTITION BY file_path)"
    load_queries = (
        _loaded_rows_sql(json_records_sql(f"({lines} AND {predicate})", schema), schema)
        for predicate, schema in [
            (f"{file_landed_at} < '2026-03-04 00:00:00+00'", fields),
            (
                f"{file_landed_at} >= '2026-03-04 00:00:00+00'",
                {**fields, new_field: "string"},
            ),
        ]
    )
    return f"""SELECT file_path, line_no, '{table}' AS target_table, {id_and_amount[0]} AS record_id,
        customer_id, {id_and_amount[1]} AS amount, event_timestamp, ingestion_timestamp, {new_field}
    FROM ({" UNION ALL BY NAME ".join(load_queries)})"""


EVOLVE_DECLARED_JSON = f"""
{_evolved_feed_sql("pos", POS_FIELDS, "cashier", "stg_pos_transactions", "transaction_id", "amount")}
UNION ALL BY NAME
{_evolved_feed_sql("ecommerce", ORDER_FIELDS, "courier", "stg_ecommerce_orders", "order_id", "total_amount")}
"""

EVOLVE_ADD_COLUMNS = f"""
SELECT * EXCLUDE (file_path, line_no) FROM ({LOAD_CRM_CSV})
UNION ALL BY NAME
SELECT * FROM crm_customers"""


def _relaxed_column_sql(feed: str, name: str) -> str:
    return f"""SELECT '{feed}' AS feed, '{name}' AS column_name, count(*) > 0 AS is_nullable,
        count(*) AS null_rows, first(file_path ORDER BY landed_at, file_path) AS relaxed_by
    FROM {feed} JOIN landed USING (file_path) WHERE {name} IS NULL"""


EVOLVE_RELAX_COLUMNS = f"""
WITH crm AS MATERIALIZED ({LOAD_CRM_CSV}), erp AS MATERIALIZED ({LOAD_ERP_CSV}),
landed AS (SELECT file_path, min(landed_at) AS landed_at FROM landing_lines GROUP BY ALL)
{" UNION ALL ".join(_relaxed_column_sql("crm", name) for name in CUSTOMER_FIELDS)}
UNION ALL
{" UNION ALL ".join(_relaxed_column_sql("erp", name) for name in INVENTORY_FIELDS)}"""

LOAD_ERROR_SAMPLES = f"""
SELECT file_path, line_no, line_text, count(*) OVER (PARTITION BY file_path) AS bad_lines
FROM ({_ALL_RECORDS}) WHERE is_bad
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) <= 5"""

LOAD_GLOB_ATOMIC = rf"""
SELECT file_pattern, count(file_path) AS file_count,
    count(*) FILTER (f.status = 'FAILED') AS failed_files,
    coalesce(sum(f.bad_lines), 0)::BIGINT AS bad_lines,
    if(failed_files > 0, 0, coalesce(sum(f.rows_loaded), 0))::BIGINT AS rows_loaded,
    if(failed_files > 0, 'FAILED', 'LOADED') AS status
FROM (VALUES ('crm/crm_customers_*.csv', 'crm/crm_customers_[^/]*\.csv'),
             ('erp/stock_*.csv', 'erp/stock_[^/]*\.csv')) AS patterns(file_pattern, spelled_out)
LEFT JOIN {FILES} f ON regexp_full_match(file_path, spelled_out)
GROUP BY file_pattern"""


def _unexpected_json_keys_sql(folder: str, fields: Mapping[str, str]) -> str:
    return f"""SELECT file_path, field_name, count(*) AS row_count
    FROM (SELECT file_path, unnest(list_distinct(json_keys(doc))) AS field_name
          FROM {_json_objects_sql(_folder(folder))})
    WHERE field_name NOT IN {tuple(map(_json_key, fields))} GROUP BY ALL"""


def _unexpected_csv_columns_sql(folder: str, fields: Mapping[str, str]) -> str:
    return f"""SELECT file_path, field_name, count(*) FILTER (NOT is_header AND {_NOT_BLANK})
    FROM (SELECT *, unnest(list_distinct(names)) AS field_name FROM {_csv_lines_sql(_folder(folder))})
    WHERE field_name NOT IN {("", *fields)} GROUP BY ALL"""


SCHEMA_DRIFT = " UNION ALL ".join(
    [
        _unexpected_json_keys_sql("pos", POS_FIELDS),
        _unexpected_json_keys_sql("ecommerce", ORDER_FIELDS),
        _unexpected_csv_columns_sql("crm", CUSTOMER_FIELDS),
        _unexpected_csv_columns_sql("erp", INVENTORY_FIELDS),
    ]
)
