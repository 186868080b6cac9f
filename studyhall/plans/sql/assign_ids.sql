SELECT id, max(id) OVER () + row_number() OVER (ORDER BY date, time, id) AS new_id FROM time_tracking
