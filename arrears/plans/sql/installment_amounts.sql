SELECT product_source, contract_no, installment_no, amount_due, amount_paid, amount_remaining, total_outstanding FROM facts
