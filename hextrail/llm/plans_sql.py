"""DuckDB equivalents of the text queries that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256({_LOWERCASE_TEXT}) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT})
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, width, unnest(range(1, len(words) - width + 2)) AS item_pos,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items),
text_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS pos,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM items)),
matches AS (SELECT * FROM text_windows JOIN item_windows USING (passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(pos, pos + width)) AS word_no FROM matches) GROUP BY doc_id),
runs AS (
    SELECT doc_id, count(*) + width - 1 AS n_words
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY doc_id, item_id, pos - item_pos ORDER BY pos) AS run
          FROM matches)
    GROUP BY doc_id, item_id, width, pos - item_pos, run)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated,
       coalesce((SELECT max(n_words) FROM runs WHERE runs.doc_id = texts.doc_id), 0) AS longest_match
FROM texts LEFT JOIN hits USING (doc_id)
"""
