SELECT national_id, contract_no, customer_name, dpd_current, total_outstanding, old_risk_score, old_priority_rank, risk_score, priority_rank, rank_delta, score_delta FROM deltas_full
