WITH decided AS (
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY verdict_time, id) AS position,
           NOT review_failure AND NOT test_failure AND EXISTS (
               FROM xp WHERE xp.check_id = flagged.id AND 5 * xp_amount::BIGINT >= 4 * max_xp::BIGINT
           ) AS good
    FROM (${flagged_checks}) AS flagged
    JOIN (SELECT check_id AS id, min(time) AS verdict_time FROM p2p WHERE state <> 'Start' GROUP BY 1) USING (id)
    LEFT JOIN tasks ON title = task
), runs AS (
    SELECT date, count(*) AS length
    FROM (SELECT date, position - row_number() OVER (PARTITION BY date ORDER BY position) AS run
          FROM decided WHERE good)
    GROUP BY date, run
)
SELECT date AS day, max(length) AS longest_run FROM runs GROUP BY date HAVING longest_run >= 2
