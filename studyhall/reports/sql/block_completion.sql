WITH listed AS (
    SELECT task, block FROM tasks JOIN (${title_blocks}) ON task = title WHERE block IS NOT NULL
), passed AS (
    SELECT peer, task, min(date) AS day
    FROM (${flagged_checks})
    WHERE review_success AND (test_success OR NOT tested)
    GROUP BY ALL
)
SELECT block, peer, max(day) AS day
FROM passed JOIN listed USING (task)
GROUP BY block, peer
HAVING count(*) = (SELECT count(*) FROM listed AS whole WHERE whole.block = listed.block)
