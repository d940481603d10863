SELECT 'COREBANK' AS source, customer_id AS source_id, nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '') AS national_id, full_name, phone, email, address FROM cb_customer UNION ALL SELECT 'CORECARD', cc_user_id, nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), ''), full_name, mobile_number, email_address, address FROM cc_user
