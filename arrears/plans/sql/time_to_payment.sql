, known AS (
    SELECT c.source AS product_source, c.product_code, c.due_date, p.paid_on,
           CAST(trunc(coalesce(c.amount_due_raw, 0)) AS BIGINT) AS due, CAST(trunc(coalesce(p.amount, 0)) AS BIGINT) AS paid
    FROM checked c LEFT JOIN paid_by_month p ON p.m = DATE '2024-12-31' AND p.source = c.source AND p.ref_id = c.ref_id
        AND p.number = CASE WHEN c.source = 'CORECARD' THEN 0 ELSE c.installment_no END
    WHERE c.reason IS NULL AND c.due_date < DATE '2024-12-31'
),
late AS (
    SELECT product_source, product_code, settled, CASE WHEN settled THEN paid_on ELSE DATE '2024-12-31' END - due_date AS days
    FROM (SELECT *, paid_on IS NOT NULL AND paid >= due AS settled FROM known)
    WHERE due > 0 AND NOT (settled AND paid_on <= due_date) AND (paid_on IS NOT NULL OR paid < due)
),
steps AS (SELECT product_source, product_code, days, count(*) AS n_paid FROM late WHERE settled GROUP BY ALL),
counted AS (
    SELECT s.product_source, s.product_code, s.days, s.n_paid, count(*) AS n_open
    FROM steps s JOIN late l ON l.product_source = s.product_source AND l.product_code = s.product_code AND l.days >= s.days
    GROUP BY ALL
)
SELECT product_source, product_code, CAST(days AS INTEGER) AS days, n_open, n_paid,
       product(1 - n_paid / n_open) OVER (PARTITION BY product_source, product_code ORDER BY days) AS share_unpaid
FROM counted
