SELECT source, ref_id, installment_no, due_date, CAST(payment_amount AS DECIMAL(30,2)) AS payment_amount, payment_date FROM matched
