WITH texts AS MATERIALIZED (
    SELECT id, is_document, row_number() OVER () AS row, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, true AS is_document FROM documents
          UNION ALL SELECT item_id, text, false FROM benchmark)
), places AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, is_document, row, least(len(words), 10) AS own_length,
                 unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), windows AS (
    SELECT id AS item_id, own_length AS length, ahead AS passage
    FROM places WHERE NOT is_document AND len(ahead) = own_length
), passages AS (
    SELECT row, place, length, ahead[1 : length] AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT length) FROM windows)) AS length FROM places WHERE is_document)
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT *, unnest(range(place, place + length)) AS word FROM passages JOIN windows USING (length, passage))
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, ifnull(n_hit, 0) AS n_hit, ifnull(len(items), 0) AS n_items,
    sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE is_document
