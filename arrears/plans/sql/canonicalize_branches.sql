SELECT raw AS raw_code, canonical AS branch_code_clean, branch_id FROM branch_resolved
