WITH spans AS (
    SELECT check_id, started_by, epoch(date)::BIGINT + start_time AS begins, begins + seconds AS ends
    FROM (${first_events}) JOIN checks ON id = check_id
    WHERE seconds > 0
)
SELECT own.check_id, own.started_by AS checking_peer, count(*) AS overlapping
FROM spans AS own
JOIN spans AS other
    ON other.started_by = own.started_by AND other.check_id <> own.check_id
   AND other.begins < own.ends AND own.begins < other.ends
GROUP BY ALL
