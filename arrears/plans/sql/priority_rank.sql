SELECT national_id, contract_no, risk_score, priority_rank FROM ranked
