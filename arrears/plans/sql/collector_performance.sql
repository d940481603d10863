SELECT collector_code, max(collector_name) AS collector_name, count(*) AS assigned, count(*) FILTER (WHERE task_status = 'DONE') AS done, count(*) FILTER (WHERE task_status = 'SKIPPED') AS skipped, count(*) FILTER (WHERE task_status = 'IN_PROGRESS') AS in_progress, CAST(floor(count(*) FILTER (WHERE task_status = 'DONE')::DOUBLE / count(*)::DOUBLE * 100.0) AS INTEGER) AS pct_done FROM updated GROUP BY collector_code ORDER BY done DESC
