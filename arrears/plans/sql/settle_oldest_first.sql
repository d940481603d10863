, dues AS (
    SELECT 'COREBANK' AS source, s.mortgage_loan_id AS ref_id, s.installment_no, d.d AS due_date,
           CAST(greatest(coalesce(s.installment_amount, 0), 0) AS DECIMAL(30,2)) AS amount_due
    FROM (SELECT DISTINCT * FROM cb_loan_schedule) s JOIN dates d ON d.raw = s.installment_due_date_raw
    WHERE d.d <= DATE '2024-12-31'
    UNION ALL
    SELECT 'CORECARD', card_account_id, installment_no, due_date, CAST(greatest(coalesce(minimum_amount_due, 0), 0) AS DECIMAL(30,2))
    FROM numbered_statements WHERE due_date <= DATE '2024-12-31'
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY source, ref_id, due_date, installment_no, amount_due) AS n,
           sum(amount_due) OVER (PARTITION BY source, ref_id ORDER BY due_date, installment_no, amount_due
                                 ROWS UNBOUNDED PRECEDING) AS need
    FROM dues
),
paid AS (
    SELECT 'COREBANK' AS source, p.mortgage_loan_id AS ref_id, d.d AS day, coalesce(p.payment_amount, 0) AS amount
    FROM (SELECT DISTINCT ON (transaction_id) * FROM cb_payment_transaction) p LEFT JOIN dates d ON d.raw = p.payment_date_raw
    UNION ALL
    SELECT 'CORECARD', s.card_account_id, d.d, coalesce(p.payment_amount, 0)
    FROM (SELECT DISTINCT ON (payment_id) * FROM cc_card_payment) p JOIN cc_card_statement s USING (statement_id)
    LEFT JOIN dates d ON d.raw = p.payment_date_raw
    UNION ALL
    SELECT DISTINCT source, ref_id, CAST(NULL AS DATE), 0 FROM dues
),
days AS (
    SELECT source, ref_id, coalesce(day, DATE '1900-01-01') AS day, sum(amount) AS amount
    FROM paid WHERE day IS NULL OR day <= DATE '2024-12-31' GROUP BY ALL
),
totals AS (SELECT *, sum(amount) OVER (PARTITION BY source, ref_id ORDER BY day) AS total FROM days),
finals AS (SELECT source, ref_id, arg_max(total, day) AS final FROM totals GROUP BY ALL),
-- A due is settled on the day after which the total is never again below it.
too_low AS (
    SELECT i.n, max(t.day) AS last_low FROM numbered i JOIN totals t USING (source, ref_id) WHERE t.total < i.need GROUP BY i.n
),
enough AS (
    SELECT i.n, min(t.day) AS day FROM numbered i JOIN totals t USING (source, ref_id) LEFT JOIN too_low l USING (n)
    WHERE t.day > coalesce(l.last_low, DATE '1800-01-01') GROUP BY i.n
),
settled AS (
    SELECT i.*, coalesce(f.final, 0) AS final,
           CASE WHEN i.need <= coalesce(f.final, 0) THEN greatest(i.due_date, coalesce(e.day, i.due_date)) END AS settled_on
    FROM numbered i LEFT JOIN finals f USING (source, ref_id) LEFT JOIN enough e USING (n)
)
SELECT source, ref_id, installment_no, due_date, amount_due,
       CAST(greatest(least(need - final, amount_due), 0) AS DECIMAL(30,2)) AS amount_open, settled_on,
       CAST(coalesce(settled_on, DATE '2024-12-31') - due_date AS INTEGER) AS dpd
FROM settled
