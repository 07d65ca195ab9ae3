"""DuckDB equivalents of the corpus jobs, limited to the columns that can be expressed in SQL."""

_LOWER_CASE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_CONTENT = _LOWER_CASE.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_CONTENT}, '[^\x20\x09-\x0D]+')"

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_CONTENT} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place
          FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n AS n_shingles, min(target) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

URL_RULE_MATCHES = f"""
WITH
rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parsed AS (
    SELECT page_id,
           {_LOWER_CASE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, len(rule_host || rule_path)) AS rule
FROM parsed LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""
