"""DuckDB reference SQL for the corpus query columns that have an exact expected result."""

from string import ascii_lowercase, ascii_uppercase

from tillhouse.llm.columns import WORD_PATTERN


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS_SQL = f"""regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '{WORD_PATTERN}')"""
_NUMBERED_WORDS_SQL = (
    f"SELECT row_number() OVER () AS n, doc_id, {_WORDS_SQL} AS words FROM documents"
)

BENCHMARK_DECONTAMINATION = f"""
WITH docs AS MATERIALIZED ({_NUMBERED_WORDS_SQL}),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item_id, width, unnest(
        [array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) run
    FROM items WHERE width > 0),
runs AS (
    SELECT n, unnest(range(len(words) - width + 1)) AS place, unnest(
        [array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) run
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM (SELECT n, item_id, unnest(range(place, place + width)) AS word
        FROM runs JOIN windows USING (run))
    GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (n)"""

LICENSE_KEY_PHRASES = f"""
WITH docs AS MATERIALIZED ({_NUMBERED_WORDS_SQL}),
phrases(phrase, label) AS (VALUES
    (['cc', 'by'], 'cc-by'),
    (['general', 'public', 'license'], 'gpl'),
    (['all', 'rights', 'reserved'], 'reserved')),
places AS (
    SELECT n, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM docs, phrases)
SELECT any_value(doc_id) AS doc_id, max(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (n) GROUP BY n"""

LISTED_URL_RULES = f"""
WITH parts AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(site, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT *, (
    SELECT arg_max(site || prefix, length(site || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS rule
FROM parts"""

SUFFIX_ARRAY_DEDUP = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, hex(encode(coalesce(text, ''))) AS digits,
        strlen(coalesce(text, '')) AS n_bytes
    FROM documents),
places AS (
    SELECT n, place, substr(digits, 2 * place + 1, 2) AS byte,
        CASE WHEN place + 200 <= n_bytes THEN md5(substr(digits, 2 * place + 1, 400)) END AS run
    FROM (SELECT *, unnest(range(n_bytes)) AS place FROM docs)),
starts AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM places),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY n ORDER BY place ROWS 199 PRECEDING) AS removed
    FROM starts),
edges AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY n ORDER BY place) goes_on FROM covered)
SELECT any_value(doc_id) AS doc_id, max(n_bytes) AS n_bytes,
    count(*) FILTER (removed) AS n_removed, count(*) FILTER (removed AND NOT goes_on) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM docs LEFT JOIN edges USING (n) GROUP BY n"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS least_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM least_id AS revisits
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, least_id, NULL) AS refers_to
FROM payloads"""
