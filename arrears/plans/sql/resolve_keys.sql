SELECT o.source, o.ref_id, o.installment_no, CASE WHEN o.national_id IN (SELECT national_id FROM dim_customer) THEN o.national_id END AS customer_key, CASE WHEN EXISTS (SELECT 1 FROM dim_product p WHERE p.product_source = o.source AND p.product_code = o.product_code) THEN o.product_code END AS product_key, b.branch_id FROM owned o LEFT JOIN branch_resolved b ON b.raw IS NOT DISTINCT FROM o.branch_raw
