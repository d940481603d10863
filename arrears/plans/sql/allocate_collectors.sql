SELECT national_id, contract_no, priority_rank, collector_code FROM tasks
