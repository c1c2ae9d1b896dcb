"""Brute-force DuckDB reference implementations of some corpus queries, for small tables."""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

_REACHABILITY_CTE = """reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT id, b FROM reached JOIN links ON other = a
), least AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), {_WORD_PATTERN_SQL}) AS words
    FROM documents
), nodes AS (
    SELECT id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles
    FROM words
), uses AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT x.id AS a, y.id AS b FROM uses x JOIN uses y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), {_REACHABILITY_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id FROM nodes JOIN least USING (id)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN_SQL}) AS words FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
        is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
