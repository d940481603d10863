SELECT national_id, contract_no, position, due_date, installment_no, amount_due, amount_paid, dpd, status FROM (SELECT f.*, CAST(row_number() OVER (PARTITION BY f.national_id, f.contract_no ORDER BY f.due_date DESC, f.installment_no DESC, f.amount_due DESC, f.amount_paid DESC, f.dpd DESC, f.status DESC) AS INTEGER) AS position FROM facts f WHERE f.due_date >= DATE '2024-06-30' AND EXISTS (SELECT 1 FROM tasks t WHERE t.national_id = f.national_id AND t.contract_no = f.contract_no)) WHERE position <= 6
