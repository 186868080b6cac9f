SELECT *
FROM (${reports/top_task_per_day})
JOIN (SELECT date, count(*) AS day_total FROM checks GROUP BY date) USING (date)
