SELECT product_source, contract_no, installment_no, national_id, due_date, dpd, status, amount_due FROM facts WHERE dpd > 0
