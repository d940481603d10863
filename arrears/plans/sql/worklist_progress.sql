SELECT collector_code, count(*) FILTER (WHERE task_status = 'DONE') AS done, count(*) AS total, CAST(floor(count(*) FILTER (WHERE task_status = 'DONE')::DOUBLE / count(*)::DOUBLE * 100.0) AS INTEGER) AS pct_done FROM updated WHERE collector_code IS NOT NULL GROUP BY collector_code
