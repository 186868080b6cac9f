WITH layouts(table_name, layout) AS (
    VALUES ('peers', ['nickname text', 'birthday date']),
           ('tasks', ['title text', 'parent_task text tasks', 'max_xp int']),
           ('checks', ['id bigint', 'peer text peers', 'task text tasks', 'date date']),
           ('p2p', ['id bigint', 'check_id bigint checks', 'checking_peer text peers', 'state text', 'time time']),
           ('verter', ['id bigint', 'check_id bigint checks', 'state text', 'time time']),
           ('transferred_points',
            ['id bigint', 'checking_peer text peers', 'checked_peer text peers', 'points_amount int']),
           ('friends', ['id bigint', 'peer_1 text peers', 'peer_2 text peers']),
           ('recommendations', ['id bigint', 'peer text peers', 'recommended_peer text peers']),
           ('xp', ['id bigint', 'check_id bigint checks', 'xp_amount int']),
           ('time_tracking', ['id bigint', 'peer text peers', 'date date', 'time time', 'state int'])
), records AS (
    SELECT line_id, table_name, layout, line_text || sep AS terminated,
           '("(?:[^"]|"")*"|[^"' || regexp_escape(sep) || ']*)' || regexp_escape(sep) AS pattern,
           regexp_extract_all(terminated, pattern, 1) AS fields
    FROM csv_lines JOIN layouts USING (table_name)
    WHERE line_no > 1
), raw_cells AS (
    SELECT line_id, table_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS field,
           string_split(unnest(layout), ' ') AS declared
    FROM records
    WHERE regexp_full_match(terminated, '(?:' || pattern || ')*') AND len(fields) = len(layout)
), cells AS (
    SELECT line_id, table_name, position, declared[1] AS column_name, declared[3] AS parent,
           if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')) AS content,
           trim(content, ' ' || chr(9)) AS bare,
           CASE WHEN declared[2] = 'text' THEN content
                WHEN declared[2] = 'time' AND regexp_full_match(bare, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                    THEN epoch(try_cast(bare AS TIME))::INT::VARCHAR
                WHEN declared[2] = 'date' AND regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare >= '0001'
                    THEN try_cast(bare AS DATE)::VARCHAR
                WHEN declared[2] = 'bigint' AND regexp_full_match(bare, '[+-]?\d+')
                    THEN try_cast(bare AS BIGINT)::VARCHAR
                WHEN declared[2] = 'int' AND regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS INT)::VARCHAR
           END AS value
    FROM raw_cells
)
SELECT line_id, table_name, position, column_name, parent, value
FROM cells
QUALIFY bool_and(content IS NULL OR value IS NOT NULL) OVER (PARTITION BY line_id)
