SELECT 'COREBANK' AS source, mortgage_loan_id AS ref_id, installment_no, CAST(payment_amount AS DECIMAL(30,2)) AS payment_amount, payment_date, n_payments FROM loan_pay UNION ALL SELECT 'CORECARD', statement_id, CAST(NULL AS INTEGER), CAST(payment_amount AS DECIMAL(30,2)), payment_date, n_payments FROM card_pay
