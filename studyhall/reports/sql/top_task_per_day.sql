SELECT date, task, count(*) AS amount
FROM checks
GROUP BY date, task
QUALIFY rank() OVER (PARTITION BY date ORDER BY amount DESC) = 1
