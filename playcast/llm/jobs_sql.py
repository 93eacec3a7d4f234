"""DuckDB reference queries for the jobs that produce exact results."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest
  FROM pages),
firsts AS (
  SELECT *, CASE WHEN payload_bytes >= 100
                 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
            END AS first_id
  FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN first_id IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       first_id AS refers_to
FROM firsts
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
item_places AS (
  SELECT item_id, words, least(len(words), 10) AS width,
         unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place
  FROM items WHERE len(words) > 0),
windows AS (
  SELECT DISTINCT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
  FROM item_places),
doc_words AS (
  SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
followed AS (
  SELECT doc_id, place, list(word) OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
  FROM doc_words),
runs AS (
  SELECT doc_id, place, words, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
  FROM followed),
hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + runs.width)) AS word_no
  FROM runs JOIN windows
    ON runs.width = windows.width AND array_to_string(words[1:runs.width], ' ') = phrase),
per_doc AS (
  SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
         string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(per_doc.items, '')) AS items_sha256,
       per_doc.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN per_doc USING (doc_id)
"""
