WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark
), terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), factors AS (
    SELECT id, count(*) OVER () AS documents, 25 + 75 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS factor
    FROM terms WHERE NOT is_item GROUP BY id
), postings AS (
    SELECT id AS doc_id, term, 1000000000 * tf // (1000 * tf + 8 * factor) AS impact,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM terms JOIN factors USING (id) WHERE NOT is_item
), scores AS (
    SELECT id AS item_id, doc_id, sum(tf * weight * impact)::BIGINT AS score
    FROM terms JOIN postings USING (term) WHERE is_item GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
