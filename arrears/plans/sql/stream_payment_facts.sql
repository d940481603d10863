SELECT product_source, contract_no, installment_no, national_id, due_date, payment_date, amount_due, amount_paid, amount_remaining, dpd, status FROM facts
