"""Equivalent DuckDB queries for the jobs in `jobs` that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH
texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS passage
    FROM words),
judged AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM windows),
kept AS (FROM judged QUALIFY NOT bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
SELECT doc_id, max(len(texts.words)) AS n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id) GROUP BY doc_id
"""
