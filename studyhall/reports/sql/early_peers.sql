SELECT peer, count(*) AS early_events FROM time_tracking WHERE time < 9 * 3600 GROUP BY peer
