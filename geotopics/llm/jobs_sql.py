"""DuckDB equivalents of the jobs that can be expressed in SQL, run against views named after the input tables."""

BENCHMARK_OVERLAP = r"""
WITH doc_words AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
item_words AS (
    SELECT item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        least(len(words), 13) AS width
    FROM benchmark
    WHERE len(words) > 0
),
item_windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM item_words
),
doc_windows AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM doc_words JOIN (SELECT DISTINCT width FROM item_words) ON width <= len(words)
),
hit_words AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS place
    FROM doc_windows JOIN item_windows USING (width, passage)
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM doc_words LEFT JOIN hits USING (row_no)
"""
