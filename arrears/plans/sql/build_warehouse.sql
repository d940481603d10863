SELECT 'dim_branch' AS table_name, count(*) AS n_rows FROM branch_master UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer UNION ALL SELECT 'dim_product', count(*) FROM dim_product UNION ALL SELECT 'dim_collector', count(*) FROM collector_staff UNION ALL SELECT 'dim_date', 5479 UNION ALL SELECT 'scoring_config', 1 UNION ALL SELECT 'fact_debt_installment', count(*) FROM facts UNION ALL SELECT 'fact_debt_installment:COREBANK', count(*) FROM facts WHERE product_source = 'COREBANK' UNION ALL SELECT 'fact_debt_installment:CORECARD', count(*) FROM facts WHERE product_source = 'CORECARD'
