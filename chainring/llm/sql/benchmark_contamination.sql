WITH worded AS (
    SELECT role, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document', doc_id, text FROM documents
          UNION ALL
          SELECT 'item', item_id, text FROM benchmark) texts (role, id, text)
),
runs AS (
    SELECT role, id, size,
           unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[n:n + size - 1], ' ')
                   FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE role = 'item')
    WHERE size > 0 AND (role = 'document' OR size = least(len(words), 13))
),
hits AS (
    SELECT d.id, len(list_distinct(flatten(list(range(d.start, d.start + d.size))))) AS n_hit,
           list_sort(list_distinct(list(i.id::VARCHAR))) AS items
    FROM runs d JOIN runs i USING (phrase)
    WHERE d.role = 'document' AND i.role = 'item'
    GROUP BY d.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE role = 'document'
