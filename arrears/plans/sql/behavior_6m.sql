SELECT national_id, contract_no, num_overdue_6m, max_dpd_6m FROM behavior
