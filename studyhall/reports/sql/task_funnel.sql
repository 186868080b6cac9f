WITH labelled AS (
    SELECT task, unnest(['task', 'block', 'all']) AS level,
           unnest([task, coalesce(block, '(none)'), 'all']) AS label
    FROM tasks JOIN (${title_blocks}) ON task = title
    UNION ALL
    SELECT NULL, 'all', 'all'
), attempts AS (
    SELECT *, review_success AND NOT review_failure AND NOT test_failure AS is_passed FROM (${flagged_checks})
)
SELECT level, label, count(id) AS attempts, count(DISTINCT peer) AS peers,
       count(*) FILTER (review_success) AS review_passed,
       count(*) FILTER (is_passed) AS passed,
       count(*) FILTER (is_passed AND has_award) AS awarded
FROM labelled LEFT JOIN attempts USING (task)
GROUP BY level, label
