SELECT decided_by AS checking_peer, count(*) AS reviews, avg((verdict = 'Failure')::INT) AS failure_rate,
       count(*) FILTER (
           verdict = 'Success' AND check_id IN (SELECT check_id FROM verter WHERE state = 'Failure')
       ) AS overturned,
       median(seconds)::DOUBLE AS median_seconds
FROM (${first_events})
GROUP BY decided_by
