"""DuckDB reference queries for the corpus jobs expressible in SQL, used to test the Spark output."""

EXACT_COPIES = r"""
WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       doc_id = min(doc_id) OVER equals AS kept,
       sha256(text) AS text_sha256
FROM plain
WINDOW equals AS (PARTITION BY text)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM items WHERE size > 0
),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
passages AS (
    SELECT doc_id, place, size, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS passage
    FROM places, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id,
           count(DISTINCT hit) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
        FROM passages JOIN windows USING (passage, size)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
