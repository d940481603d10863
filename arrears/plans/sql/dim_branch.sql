SELECT CAST(branch_id AS INTEGER) AS branch_sk, branch_code_clean, branch_name, city, region FROM branch_master
