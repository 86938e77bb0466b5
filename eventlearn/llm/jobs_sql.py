"""DuckDB reference queries for the corpus job outputs that SQL can express, using all-pairs comparison."""

_LOWERCASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = rf"""regexp_extract_all({_LOWERCASE_SQL.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+')"""

MATCHING_URL_RULES = f"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parts AS (
    SELECT page_id, {_LOWERCASE_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::double[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT other, origin FROM reached JOIN links USING (vec_id)),
degrees AS (SELECT vec_id, count(*) AS n FROM links GROUP BY ALL)
SELECT vec_id, coalesce(n, 0) AS n_links, min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached LEFT JOIN degrees USING (vec_id) GROUP BY vec_id, n"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words), 3) - 1)]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.doc_id, other FROM overlap JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""
