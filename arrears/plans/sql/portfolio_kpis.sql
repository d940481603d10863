SELECT count(DISTINCT contract_no) FILTER (WHERE dpd_current > 0) AS kpi_overdue, CAST(coalesce(sum(total_outstanding) FILTER (WHERE dpd_current > 0), 0) AS BIGINT) AS kpi_outstanding, count(*) AS total_tasks, count(*) FILTER (WHERE task_status = 'DONE') AS done_tasks, round_even(100.0 * count(*) FILTER (WHERE task_status = 'DONE') / greatest(count(*), 1) * 10.0, 0) / 10.0 AS kpi_done_pct, count(DISTINCT collector_code) AS kpi_active_collectors FROM updated
