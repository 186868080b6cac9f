WITH days AS (
    SELECT *, (date - lag(date) OVER (PARTITION BY peer ORDER BY date)) IS DISTINCT FROM 1 AS begins
    FROM (SELECT DISTINCT peer, date FROM time_tracking WHERE state = 1)
), runs AS (
    SELECT peer, began, count(*) AS length
    FROM (SELECT peer, max(date) FILTER (begins) OVER (PARTITION BY peer ORDER BY date) AS began FROM days)
    GROUP BY ALL
)
SELECT peer, count(*) AS streaks, max(length) AS longest_days,
       first(began ORDER BY length DESC, began) AS longest_start
FROM runs
GROUP BY peer
