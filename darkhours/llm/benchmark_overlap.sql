-- DuckDB: every run of words in every document, compared with every window of the benchmark.
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, words[first:first + 12] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS first
          FROM texts WHERE is_item AND len(words) > 0)),
runs AS (
    SELECT doc_id, first,
           list(word) OVER (PARTITION BY doc_id ORDER BY first
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS onward
    FROM (SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first
          FROM texts WHERE NOT is_item)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS place
    FROM (SELECT doc_id, first, onward[1:size] AS phrase
          FROM runs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(onward))
    JOIN windows USING (phrase))
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits ON hits.doc_id = id
GROUP BY id, n_words
