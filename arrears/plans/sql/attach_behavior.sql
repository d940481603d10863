SELECT national_id, contract_no, dpd_current, num_overdue_6m, max_dpd_6m FROM task_base
