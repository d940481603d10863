SELECT source, ref_id, installment_no, CAST(year(due_date) * 10000 + month(due_date) * 100 + day(due_date) AS INTEGER) AS due_date_sk, CAST(year(payment_date) * 10000 + month(payment_date) * 100 + day(payment_date) AS INTEGER) AS payment_date_sk FROM matched
