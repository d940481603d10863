SELECT branch_code_clean, dpd_bucket, count(*) AS n_tasks, CAST(sum(total_outstanding) AS BIGINT) AS outstanding, count(collector_code) AS n_assigned, max(dpd_current) AS max_dpd FROM tasks GROUP BY branch_code_clean, dpd_bucket
