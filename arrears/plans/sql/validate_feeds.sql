SELECT 'cb_mortgage_loan' AS feed, 'start_date_raw' AS column_name, 'unreadable_date' AS check_name, count(*) FILTER (WHERE NOT (start_date_raw IS NULL OR lower(regexp_replace(start_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none')) AND d.d IS NULL) AS n_rows FROM cb_mortgage_loan LEFT JOIN dates d ON d.raw = cb_mortgage_loan.start_date_raw
UNION ALL
SELECT 'cb_mortgage_loan', 'start_date_raw', 'missing_date', count(*) FILTER (WHERE (start_date_raw IS NULL OR lower(regexp_replace(start_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none'))) FROM cb_mortgage_loan
UNION ALL
SELECT 'cb_loan_schedule' AS feed, 'installment_due_date_raw' AS column_name, 'unreadable_date' AS check_name, count(*) FILTER (WHERE NOT (installment_due_date_raw IS NULL OR lower(regexp_replace(installment_due_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none')) AND d.d IS NULL) AS n_rows FROM cb_loan_schedule LEFT JOIN dates d ON d.raw = cb_loan_schedule.installment_due_date_raw
UNION ALL
SELECT 'cb_loan_schedule', 'installment_due_date_raw', 'missing_date', count(*) FILTER (WHERE (installment_due_date_raw IS NULL OR lower(regexp_replace(installment_due_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none'))) FROM cb_loan_schedule
UNION ALL
SELECT 'cb_payment_transaction' AS feed, 'payment_date_raw' AS column_name, 'unreadable_date' AS check_name, count(*) FILTER (WHERE NOT (payment_date_raw IS NULL OR lower(regexp_replace(payment_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none')) AND d.d IS NULL) AS n_rows FROM cb_payment_transaction LEFT JOIN dates d ON d.raw = cb_payment_transaction.payment_date_raw
UNION ALL
SELECT 'cb_payment_transaction', 'payment_date_raw', 'missing_date', count(*) FILTER (WHERE (payment_date_raw IS NULL OR lower(regexp_replace(payment_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none'))) FROM cb_payment_transaction
UNION ALL
SELECT 'cc_card_account' AS feed, 'opened_date_raw' AS column_name, 'unreadable_date' AS check_name, count(*) FILTER (WHERE NOT (opened_date_raw IS NULL OR lower(regexp_replace(opened_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none')) AND d.d IS NULL) AS n_rows FROM cc_card_account LEFT JOIN dates d ON d.raw = cc_card_account.opened_date_raw
UNION ALL
SELECT 'cc_card_account', 'opened_date_raw', 'missing_date', count(*) FILTER (WHERE (opened_date_raw IS NULL OR lower(regexp_replace(opened_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none'))) FROM cc_card_account
UNION ALL
SELECT 'cc_card_statement' AS feed, 'statement_date_raw' AS column_name, 'unreadable_date' AS check_name, count(*) FILTER (WHERE NOT (statement_date_raw IS NULL OR lower(regexp_replace(statement_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none')) AND d.d IS NULL) AS n_rows FROM cc_card_statement LEFT JOIN dates d ON d.raw = cc_card_statement.statement_date_raw
UNION ALL
SELECT 'cc_card_statement', 'statement_date_raw', 'missing_date', count(*) FILTER (WHERE (statement_date_raw IS NULL OR lower(regexp_replace(statement_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none'))) FROM cc_card_statement
UNION ALL
SELECT 'cc_card_statement' AS feed, 'payment_due_date_raw' AS column_name, 'unreadable_date' AS check_name, count(*) FILTER (WHERE NOT (payment_due_date_raw IS NULL OR lower(regexp_replace(payment_due_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none')) AND d.d IS NULL) AS n_rows FROM cc_card_statement LEFT JOIN dates d ON d.raw = cc_card_statement.payment_due_date_raw
UNION ALL
SELECT 'cc_card_statement', 'payment_due_date_raw', 'missing_date', count(*) FILTER (WHERE (payment_due_date_raw IS NULL OR lower(regexp_replace(payment_due_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none'))) FROM cc_card_statement
UNION ALL
SELECT 'cc_card_payment' AS feed, 'payment_date_raw' AS column_name, 'unreadable_date' AS check_name, count(*) FILTER (WHERE NOT (payment_date_raw IS NULL OR lower(regexp_replace(payment_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none')) AND d.d IS NULL) AS n_rows FROM cc_card_payment LEFT JOIN dates d ON d.raw = cc_card_payment.payment_date_raw
UNION ALL
SELECT 'cc_card_payment', 'payment_date_raw', 'missing_date', count(*) FILTER (WHERE (payment_date_raw IS NULL OR lower(regexp_replace(payment_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none'))) FROM cc_card_payment
UNION ALL
SELECT 'cb_customer', 'national_id', 'missing_national_id', count(*) FILTER (WHERE nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '') IS NULL) FROM cb_customer
UNION ALL
SELECT 'cc_user', 'national_id', 'missing_national_id', count(*) FILTER (WHERE nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '') IS NULL) FROM cc_user
UNION ALL
SELECT 'cb_mortgage_loan', 'branch_code_raw', 'unknown_branch', count(*) FILTER (WHERE nullif(regexp_replace(branch_code_raw, '^\s+|\s+$', '', 'g'), '') IS NOT NULL AND regexp_replace(branch_code_raw, '^\s+|\s+$', '', 'g') NOT IN (SELECT raw_code FROM branch_aliases)) FROM cb_mortgage_loan
UNION ALL
SELECT 'cc_card_account', 'issuing_branch_code_raw', 'unknown_branch', count(*) FILTER (WHERE nullif(regexp_replace(issuing_branch_code_raw, '^\s+|\s+$', '', 'g'), '') IS NOT NULL AND regexp_replace(issuing_branch_code_raw, '^\s+|\s+$', '', 'g') NOT IN (SELECT raw_code FROM branch_aliases)) FROM cc_card_account
UNION ALL
SELECT 'collector_staff', 'branch_code_raw', 'unknown_branch', count(*) FILTER (WHERE nullif(regexp_replace(branch_code_raw, '^\s+|\s+$', '', 'g'), '') IS NOT NULL AND regexp_replace(branch_code_raw, '^\s+|\s+$', '', 'g') NOT IN (SELECT raw_code FROM branch_aliases)) FROM collector_staff
UNION ALL
SELECT 'cb_mortgage_loan', 'customer_id', 'orphan', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cb_customer p WHERE p.customer_id = c.customer_id)) FROM cb_mortgage_loan c
UNION ALL
SELECT 'cb_loan_schedule', 'mortgage_loan_id', 'orphan', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cb_mortgage_loan p WHERE p.mortgage_loan_id = c.mortgage_loan_id)) FROM cb_loan_schedule c
UNION ALL
SELECT 'cb_payment_transaction', 'mortgage_loan_id,installment_no', 'orphan', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cb_loan_schedule p WHERE p.mortgage_loan_id = c.mortgage_loan_id AND p.installment_no = c.installment_no)) FROM cb_payment_transaction c
UNION ALL
SELECT 'cc_card_account', 'cc_user_id', 'orphan', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cc_user p WHERE p.cc_user_id = c.cc_user_id)) FROM cc_card_account c
UNION ALL
SELECT 'cc_card_statement', 'card_account_id', 'orphan', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cc_card_account p WHERE p.card_account_id = c.card_account_id)) FROM cc_card_statement c
UNION ALL
SELECT 'cc_card_payment', 'statement_id', 'orphan', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cc_card_statement p WHERE p.statement_id = c.statement_id)) FROM cc_card_payment c
UNION ALL
SELECT 'branch_master', '*', 'repeated_row', (SELECT count(*) FROM branch_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branch_master))
UNION ALL
SELECT 'branch_aliases', '*', 'repeated_row', (SELECT count(*) FROM branch_aliases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branch_aliases))
UNION ALL
SELECT 'collector_staff', '*', 'repeated_row', (SELECT count(*) FROM collector_staff) - (SELECT count(*) FROM (SELECT DISTINCT * FROM collector_staff))
UNION ALL
SELECT 'cb_customer', '*', 'repeated_row', (SELECT count(*) FROM cb_customer) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cb_customer))
UNION ALL
SELECT 'cc_user', '*', 'repeated_row', (SELECT count(*) FROM cc_user) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cc_user))
UNION ALL
SELECT 'cb_mortgage_loan', '*', 'repeated_row', (SELECT count(*) FROM cb_mortgage_loan) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cb_mortgage_loan))
UNION ALL
SELECT 'cb_loan_schedule', '*', 'repeated_row', (SELECT count(*) FROM cb_loan_schedule) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cb_loan_schedule))
UNION ALL
SELECT 'cb_payment_transaction', '*', 'repeated_row', (SELECT count(*) FROM cb_payment_transaction) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cb_payment_transaction))
UNION ALL
SELECT 'cc_card_account', '*', 'repeated_row', (SELECT count(*) FROM cc_card_account) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cc_card_account))
UNION ALL
SELECT 'cc_card_statement', '*', 'repeated_row', (SELECT count(*) FROM cc_card_statement) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cc_card_statement))
UNION ALL
SELECT 'cc_card_payment', '*', 'repeated_row', (SELECT count(*) FROM cc_card_payment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cc_card_payment))
UNION ALL
SELECT 'task_status_log', '*', 'repeated_row', (SELECT count(*) FROM task_status_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM task_status_log))
