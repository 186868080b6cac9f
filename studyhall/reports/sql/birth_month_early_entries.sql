SELECT strftime(date, '%Y-%m') AS month, count(*) AS entries, count(*) FILTER (time < 43200) AS early_entries,
       round(100 * early_entries / entries)::BIGINT AS percentage
FROM time_tracking JOIN peers ON nickname = peer AND month(birthday) = month(date)
WHERE state = 1
GROUP BY 1
