WITH stays AS (${daily_stays})
SELECT instants.date, count(*) AS peak, instant::INT AS peak_time
FROM (SELECT DISTINCT date, arrives AS instant FROM stays) AS instants
JOIN stays ON stays.date = instants.date AND arrives <= instant AND instant < leaves
GROUP BY instants.date, instant
QUALIFY row_number() OVER (PARTITION BY instants.date ORDER BY peak DESC, instant) = 1
