SELECT national_id, contract_no, priority_rank, CASE WHEN priority_rank <= 3 THEN 'top3' WHEN priority_rank <= 10 THEN 'top10' END AS tier, CAST(round_even(total_outstanding / 1000000.0, 0) AS BIGINT) AS outstanding_m FROM tasks
