SELECT 'COREBANK' AS source, nid AS national_id, customer_id AS source_id, full_name, phone FROM loan_records UNION ALL SELECT 'CORECARD', nid, cc_user_id, full_name, mobile_number FROM card_records
