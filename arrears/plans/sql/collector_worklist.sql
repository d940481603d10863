SELECT collector_code, CAST(row_number() OVER (PARTITION BY collector_code ORDER BY priority_rank, contract_no, national_id) AS INTEGER) AS position, national_id, contract_no, customer_name, phone, priority_rank, risk_score, dpd_bucket, assigned_channel, task_status FROM updated WHERE collector_code IS NOT NULL
