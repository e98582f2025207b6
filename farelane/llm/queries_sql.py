"""Independent brute-force reference implementations of some `queries` in DuckDB SQL, used by the tests."""

from __future__ import annotations

_COMPONENTS_CTE = """
reached(id, root) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT links.other, min(reached.root)
    FROM reached JOIN links USING (id) JOIN recurring.reached known ON known.id = links.other
    WHERE reached.root < known.root GROUP BY links.other
)"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))])
        AS shingle
    FROM worded WHERE len(words) > 0
), nodes AS (
    SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id
), common AS (
    SELECT a.id, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT common.id, other FROM common JOIN nodes a USING (id) JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, root AS component_id FROM nodes JOIN reached USING (id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits FROM pages
), owned AS (
    SELECT *, nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT page_id, CAST(strlen(payload) AS BIGINT) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || bits[i + 1 : i + 5] AS INTEGER)] FOR i IN range(0, 160, 5)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, 'ok' AS status
FROM owned
"""
