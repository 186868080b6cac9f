SELECT task, nullif(regexp_extract(task, '(?s)^(.+?)[0-9]', 1), '') AS block
FROM (SELECT title AS task FROM tasks UNION SELECT task FROM checks)
