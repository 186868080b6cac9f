SELECT date, count(*) AS events, count(*) FILTER (state = 1) AS entries, count(DISTINCT peer) AS peers,
       min(id) AS lowest_id, max(id) AS highest_id
FROM time_tracking GROUP BY date
