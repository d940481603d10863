SELECT source, CASE WHEN copy > 1 THEN 'repeated' WHEN n_facts IS NULL THEN 'no_installment' WHEN n_facts = 0 THEN 'rejected'
                    WHEN n_facts = 1 THEN 'loaded' ELSE 'multiplied' END AS outcome,
       count(*) AS n_payments, sum(amount) AS amount, sum(amount * coalesce(n_facts, 0)) AS booked
FROM (
    SELECT 'COREBANK' AS source, mortgage_loan_id AS ref_id, installment_no AS number, coalesce(payment_amount, 0) AS amount,
           row_number() OVER (PARTITION BY transaction_id) AS copy FROM cb_payment_transaction
    UNION ALL
    SELECT 'CORECARD', statement_id, 0, coalesce(payment_amount, 0), row_number() OVER (PARTITION BY payment_id) FROM cc_card_payment)
LEFT JOIN (SELECT source, ref_id, CASE WHEN source = 'CORECARD' THEN 0 ELSE installment_no END AS number,
                  count(*) FILTER (WHERE reason IS NULL) AS n_facts FROM checked GROUP BY ALL) USING (source, ref_id, number)
GROUP BY ALL
