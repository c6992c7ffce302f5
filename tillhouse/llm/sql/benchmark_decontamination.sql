-- Every window of every document, compared with every window of the benchmark.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM placed
), shared AS (
    SELECT d.id AS doc_id, i.id AS item_id, unnest(range(d.place, d.place + len(i.next_ten))) AS hit
    FROM ahead d JOIN ahead i ON d.word = i.word AND d.next_ten[:len(i.next_ten)] = i.next_ten
    WHERE NOT d.is_item AND i.is_item AND len(i.next_ten) = least(i.n_words, 10)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM shared GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON found.doc_id = split.id
WHERE NOT is_item
