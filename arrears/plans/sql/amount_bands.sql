SELECT national_id, contract_no, total_outstanding, CASE WHEN total_outstanding < 100000000 THEN 10 WHEN total_outstanding < 500000000 THEN 30 WHEN total_outstanding < 1000000000 THEN 60 ELSE 100 END AS amount_band FROM task_base
