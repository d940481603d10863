SELECT national_id, contract_no, dpd_current, dpd_bucket, assigned_channel FROM task_base
