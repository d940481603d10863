SELECT nid AS national_id, 'stored' AS origin, customer_id AS source_id FROM loan_records UNION ALL SELECT nid, 'inserted', min(cc_user_id) FROM (SELECT nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '') AS nid, cc_user_id FROM cc_user) WHERE nid IS NOT NULL AND nid NOT IN (SELECT nid FROM loan_records) GROUP BY nid
