WITH cohorts AS (
    SELECT peer, date_trunc('month', min(date)) AS began, count(*) OVER (PARTITION BY began) AS cohort_size
    FROM checks GROUP BY peer
)
SELECT strftime(began, '%Y-%m') AS cohort, date_diff('month', began, date_trunc('month', date))::INT AS months_after,
       count(DISTINCT peer) AS active_peers, cohort_size, count(DISTINCT peer) / cohort_size AS retention
FROM checks JOIN cohorts USING (peer)
GROUP BY cohort, months_after, cohort_size
