SELECT t.national_id, t.contract_no, CASE WHEN t.dpd_current >= 30 THEN d.risk_score ELSE t.risk_score END AS risk_score, CASE WHEN t.dpd_current >= 30 THEN d.priority_rank ELSE t.priority_rank END AS priority_rank, CASE WHEN t.dpd_current >= 30 THEN 2 ELSE t.config_id END AS config_id, t.task_status, t.collector_code FROM tasks t JOIN deltas_full d ON d.national_id = t.national_id AND d.contract_no = t.contract_no
