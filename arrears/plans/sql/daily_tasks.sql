SELECT snapshot_date, national_id, customer_name, phone, email, contract_no, product_source, product_code,
       branch_code_clean, branch_name, total_outstanding, amount_due_current, dpd_current, dpd_bucket,
       assigned_channel, num_overdue_6m, max_dpd_6m, risk_score, priority_rank, collector_code, collector_name,
       task_status, config_id
FROM tasks
