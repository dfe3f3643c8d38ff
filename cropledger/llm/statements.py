"""Independent DuckDB reference implementations of the corpus queries expressible in SQL."""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id, CASE WHEN contains(url, '://')
        THEN split_part(split_part(substr(url, strpos(url, '://') + 3), '?', 1), '#', 1)
        ELSE '' END AS address
    FROM pages
), parts AS (
    SELECT page_id,
        translate(split_part(address, '/', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        substr(address, length(split_part(address, '/', 1)) + 1) AS path
    FROM addresses
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEATED_LINE_REMOVAL_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, line_no, line, coalesce(keeper <> doc_id, false) AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_RANKINGS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL
), held AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY id) AS length, sum(tf) OVER () AS all_terms,
        count(DISTINCT id) OVER () AS all_documents
    FROM terms WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc_id,
        sum(item.tf * floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::bigint
            * (1000000000 * held.tf
               // (1000 * held.tf + 12 * (75 + 25 * length * all_documents // all_terms)))
        )::bigint AS score
    FROM terms item JOIN held USING (term) WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::int AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
