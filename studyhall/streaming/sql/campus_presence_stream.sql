SELECT peer, id AS last_id, date AS last_date, time AS last_time, state = 1 AS on_campus
FROM time_tracking
QUALIFY row_number() OVER (PARTITION BY peer ORDER BY date DESC, time DESC, id DESC) = 1
