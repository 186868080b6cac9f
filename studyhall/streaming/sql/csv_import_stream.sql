SELECT file_name, count(*) FILTER (is_new) AS loaded, count(*) FILTER (NOT is_new) AS duplicates,
       count(*) FILTER (is_new IS NULL AND line_no > 1) AS invalid
FROM csv_lines LEFT JOIN (${plans/valid_swipes}) USING (line_id)
WHERE table_name = 'time_tracking'
GROUP BY file_name
