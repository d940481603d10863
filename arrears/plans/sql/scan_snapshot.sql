SELECT national_id, contract_no, dpd_current, total_outstanding, risk_score, priority_rank, task_status FROM tasks
