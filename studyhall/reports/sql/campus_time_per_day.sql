SELECT peer, date, sum(leaves - arrives)::BIGINT AS seconds FROM (${daily_stays}) GROUP BY ALL
