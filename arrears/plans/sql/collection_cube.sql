SELECT region, branch_code_clean, product_source, product_code, CAST(year(due_date) AS INTEGER) AS year,
       CAST(quarter(due_date) AS INTEGER) AS quarter, count(*) AS n_installments, count(*) FILTER (WHERE dpd > 0) AS n_late,
       sum(amount_due) AS amount_due, sum(amount_remaining) AS amount_remaining,
       1 - sum(amount_remaining) / nullif(sum(amount_due), 0) AS collected_rate
FROM facts JOIN branch_master USING (branch_code_clean) WHERE due_date <= DATE '2024-12-31'
GROUP BY ROLLUP (region, branch_code_clean), ROLLUP (product_source, product_code), ROLLUP (year(due_date), quarter(due_date))
