SELECT task_status, count(*) AS cnt FROM updated GROUP BY task_status
