SELECT product_source, contract_no, installment_no, national_id, product_code, branch_code_clean, due_date, payment_date, amount_due, amount_paid, amount_remaining, dpd, status, total_outstanding FROM facts WHERE product_source = 'CORECARD'
