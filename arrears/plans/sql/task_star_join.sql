SELECT national_id, contract_no, customer_name, phone, email, product_source, product_code, branch_code_clean, branch_name FROM task_base
