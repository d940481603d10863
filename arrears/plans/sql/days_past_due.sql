SELECT product_source, contract_no, installment_no, due_date, payment_date, dpd FROM facts
