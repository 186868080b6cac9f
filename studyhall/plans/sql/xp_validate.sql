WITH judged AS (
    SELECT seq, xp_id, check_id, xp_amount,
           if(xp_id IS NULL OR check_id IS NULL OR xp_amount IS NULL, 'missing_value', ${broken_award_rule}) AS fault
    FROM (SELECT DISTINCT * FROM write_calls WHERE kind = 'award') AS offer
)
SELECT seq, xp_id, check_id, xp_amount,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN xp_id IN (SELECT id FROM xp) THEN 'duplicate_id'
            WHEN seq > min(seq) OVER (PARTITION BY xp_id, fault) THEN 'duplicate_id'
            ELSE 'accepted' END AS outcome
FROM judged
