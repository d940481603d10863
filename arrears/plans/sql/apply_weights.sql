SELECT w.national_id, w.contract_no, w.new_score AS risk_score, CAST(rank() OVER (ORDER BY w.new_score DESC) AS INTEGER) AS priority_rank, 2 AS config_id, w.collector_code, w.task_status, w.assigned_channel FROM whatif_scored w
