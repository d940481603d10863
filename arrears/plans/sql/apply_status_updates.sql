SELECT national_id, contract_no, task_status, last_change_id FROM updated
