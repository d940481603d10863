, loans AS (
    SELECT DISTINCT l.mortgage_loan_id, l.product_code, d.d AS start_date
    FROM cb_mortgage_loan l JOIN dates d ON d.raw = l.start_date_raw
    WHERE l.product_code IN ('HOME', 'CAR', 'BUSINESS') AND d.d IS NOT NULL
),
late_installments AS (
    SELECT ref_id, due_date + 30 AS behind_on FROM matched
    WHERE source = 'COREBANK' AND CASE WHEN payment_date IS NOT NULL THEN payment_date ELSE DATE '2024-12-31' END - due_date >= 30
),
ages AS (
    SELECT l.*, m.m AS months, CAST(l.start_date + to_months(CAST(m.m AS INTEGER)) AS DATE) AS reached_on
    FROM loans l, generate_series(1, 400) m(m) WHERE l.start_date + to_months(CAST(m.m AS INTEGER)) <= DATE '2024-12-31'
)
SELECT CAST(date_trunc('quarter', a.start_date) AS DATE) AS start_quarter, a.product_code, CAST(a.months AS INTEGER) AS months,
       count(*) AS n_loans, count(b.behind_on) AS n_late, count(b.behind_on) / count(*) AS late_share
FROM ages a LEFT JOIN (SELECT ref_id, min(behind_on) AS behind_on FROM late_installments GROUP BY ref_id) b
    ON b.ref_id = a.mortgage_loan_id AND b.behind_on <= a.reached_on
GROUP BY ALL
