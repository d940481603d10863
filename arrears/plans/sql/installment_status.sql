SELECT product_source, contract_no, installment_no, amount_due, amount_paid, due_date, payment_date, status FROM facts
