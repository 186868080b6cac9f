SELECT strftime(date, '%Y-%m') AS month, round(100 * count_if(time < 43200) / count(*))::BIGINT AS percentage
FROM time_tracking JOIN peers ON nickname = peer AND month(birthday) = month(date)
GROUP BY 1
