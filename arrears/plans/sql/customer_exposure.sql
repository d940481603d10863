SELECT national_id, count(*) AS n_contracts, count(*) FILTER (WHERE product_source = 'COREBANK') AS n_loan, count(*) FILTER (WHERE product_source = 'CORECARD') AS n_card, CAST(sum(total_outstanding) AS BIGINT) AS outstanding, max(dpd_current) AS max_dpd, min(priority_rank) AS top_rank FROM tasks GROUP BY national_id
