WITH attempts AS (
    SELECT peer, task, date, review_success AND NOT review_failure AND NOT test_failure AS passed,
           row_number() OVER (PARTITION BY peer, task ORDER BY date, id) AS position,
           (SELECT max(xp_amount) FROM xp WHERE check_id = flagged.id) AS best
    FROM (${flagged_checks}) AS flagged
)
SELECT peer, task, count(*) AS attempts, min(date) AS first_date, min(date) FILTER (passed) AS passed_date,
       min(position) FILTER (passed) AS attempts_to_pass, max(best) AS best_xp
FROM attempts
GROUP BY peer, task
