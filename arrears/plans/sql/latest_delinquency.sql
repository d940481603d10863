SELECT national_id, contract_no, due_date, installment_no, dpd AS dpd_current, amount_due AS amount_due_current, total_outstanding, product_source, product_code, branch_code_clean FROM latest
