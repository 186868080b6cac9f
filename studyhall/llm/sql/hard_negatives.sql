WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, other.label = anchor.label AS is_alike,
           coalesce(list_sum(list_transform(list_zip(anchor.vector, other.vector), lambda p: p[1] * p[2])), 0) AS score
    FROM vectors AS anchor JOIN vectors AS other ON other.vec_id <> anchor.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positives.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positives.vec_id ORDER BY scores.score DESC, scores.vec_id))::INTEGER
           AS rank,
       scores.vec_id AS negative_id, positives.score::BIGINT AS positive_score, scores.score::BIGINT AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT scores.is_alike AND 100 * scores.score BETWEEN 80 * positives.score AND 100 * positives.score
QUALIFY rank <= 5
