SELECT peer, date + n::INT AS date, greatest(time - n * 86400, 0) AS arrives,
       least(time + seconds - n * 86400, 86400) AS leaves
FROM (SELECT *, unnest(range((time + seconds) // 86400 + 1)) AS n FROM (${campus_visits}))
WHERE arrives < leaves
