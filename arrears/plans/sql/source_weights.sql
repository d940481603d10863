SELECT national_id, contract_no, product_source, CASE WHEN upper(product_source) = 'COREBANK' THEN 10 ELSE 5 END AS source_points FROM task_base
