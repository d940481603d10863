SELECT national_id, contract_no, team, pool_branch, is_fallback FROM pooled
