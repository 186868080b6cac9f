SELECT *, id NOT IN (SELECT id FROM time_tracking) AND line_id = min(line_id) OVER (PARTITION BY id) AS is_new
FROM (
    SELECT line_id, v[1]::BIGINT AS id, v[2] AS peer, v[3]::DATE AS date, v[4]::INT AS time, v[5]::INT AS state
    FROM (
        SELECT line_id, list(value ORDER BY position) AS v
        FROM (${readable_cells})
        WHERE table_name = 'time_tracking'
        GROUP BY line_id HAVING count(value) = 5
    )
)
WHERE state IN (1, 2) AND peer IN (SELECT nickname FROM peers)
