-- Shared CTEs: the warehouse and the 2024-12-31 task snapshot, written
-- independently of the Spark jobs (DuckDB dialect) to check their results.
WITH
raw_dates AS (
    SELECT start_date_raw AS raw FROM cb_mortgage_loan
    UNION SELECT installment_due_date_raw FROM cb_loan_schedule
    UNION SELECT payment_date_raw FROM cb_payment_transaction
    UNION SELECT opened_date_raw FROM cc_card_account
    UNION SELECT statement_date_raw FROM cc_card_statement
    UNION SELECT payment_due_date_raw FROM cc_card_statement
    UNION SELECT payment_date_raw FROM cc_card_payment
),
stripped_dates AS (
    SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s FROM raw_dates WHERE raw IS NOT NULL
),
dates AS (
    SELECT raw, CASE
        WHEN lower(s) IN ('', 'nan', 'none') THEN NULL
        WHEN regexp_full_match(s, '(\d{1,2})\s+[Tt]h[Gg]\s+(\d{1,2})\s+(\d{4})')
            THEN try_cast(regexp_replace(s, '^(\d{1,2})\s+[Tt]h[Gg]\s+(\d{1,2})\s+(\d{4})$', '\3-\2-\1') AS DATE)
        WHEN regexp_full_match(s, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(s AS DATE)
        WHEN regexp_full_match(s, '\d{4}/\d{1,2}/\d{1,2}') THEN try_cast(replace(s, '/', '-') AS DATE)
        WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}') THEN coalesce(
            try_cast(regexp_replace(s, '^(\d{1,2})/(\d{1,2})/(\d{4})$', '\3-\2-\1') AS DATE),
            try_cast(regexp_replace(s, '^(\d{1,2})/(\d{1,2})/(\d{4})$', '\3-\1-\2') AS DATE))
        WHEN regexp_full_match(s, '\d{1,2}-\d{1,2}-\d{4}') THEN coalesce(
            try_cast(regexp_replace(s, '^(\d{1,2})-(\d{1,2})-(\d{4})$', '\3-\2-\1') AS DATE),
            try_cast(regexp_replace(s, '^(\d{1,2})-(\d{1,2})-(\d{4})$', '\3-\1-\2') AS DATE))
        WHEN regexp_full_match(s, '\d{1,2}\.\d{1,2}\.\d{4}')
            THEN try_cast(regexp_replace(s, '^(\d{1,2})\.(\d{1,2})\.(\d{4})$', '\3-\2-\1') AS DATE)
        WHEN regexp_full_match(s, '\d{8}')
            THEN try_cast(regexp_replace(s, '^(\d{4})(\d{2})(\d{2})$', '\1-\2-\3') AS DATE)
        WHEN regexp_full_match(s, '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN CAST(try_strptime(s, '%d-%b-%Y') AS DATE)
        WHEN regexp_full_match(s, '\d{1,2} [A-Za-z]{3} \d{4}') THEN CAST(try_strptime(s, '%d %b %Y') AS DATE)
        WHEN regexp_full_match(s, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN CAST(try_strptime(s, '%b %d, %Y') AS DATE)
    END AS d
    FROM stripped_dates
),
raw_branches AS (
    SELECT branch_code_raw AS raw FROM cb_mortgage_loan
    UNION SELECT issuing_branch_code_raw FROM cc_card_account
    UNION SELECT branch_code_raw FROM collector_staff
),
default_branch AS (SELECT branch_code_clean AS code FROM branch_master WHERE branch_id = 1),
branch_map AS (
    SELECT r.raw,
           CASE WHEN nullif(regexp_replace(r.raw, '^\s+|\s+$', '', 'g'), '') IS NULL THEN (SELECT code FROM default_branch)
                ELSE coalesce(a.branch_code_clean, regexp_replace(r.raw, '^\s+|\s+$', '', 'g')) END AS canonical
    FROM raw_branches r
    LEFT JOIN branch_aliases a ON a.raw_code = regexp_replace(r.raw, '^\s+|\s+$', '', 'g')
),
branch_resolved AS (
    SELECT b.raw, b.canonical, coalesce(m.branch_id, 1) AS branch_id,
           coalesce(m.branch_code_clean, (SELECT code FROM default_branch)) AS master_code
    FROM branch_map b LEFT JOIN branch_master m ON m.branch_code_clean = b.canonical
),
loan_pay AS (
    SELECT p.mortgage_loan_id, p.installment_no, sum(p.payment_amount) AS payment_amount,
           max(d.d) AS payment_date, count(*) AS n_payments
    FROM cb_payment_transaction p LEFT JOIN dates d ON d.raw = p.payment_date_raw
    WHERE p.mortgage_loan_id IS NOT NULL AND p.installment_no IS NOT NULL
    GROUP BY p.mortgage_loan_id, p.installment_no
),
card_pay AS (
    SELECT p.statement_id, sum(p.payment_amount) AS payment_amount, max(d.d) AS payment_date,
           count(*) AS n_payments
    FROM cc_card_payment p LEFT JOIN dates d ON d.raw = p.payment_date_raw
    WHERE p.statement_id IS NOT NULL
    GROUP BY p.statement_id
),
numbered_statements AS (
    SELECT st.*, sd.d AS statement_date, dd.d AS due_date,
           CAST(row_number() OVER (PARTITION BY st.card_account_id
                                   ORDER BY sd.d ASC NULLS LAST, st.statement_id) AS INTEGER) AS installment_no
    FROM cc_card_statement st
    LEFT JOIN dates sd ON sd.raw = st.statement_date_raw
    LEFT JOIN dates dd ON dd.raw = st.payment_due_date_raw
),
matched AS (
    SELECT 'COREBANK' AS source, s.mortgage_loan_id AS ref_id, s.installment_no, dd.d AS due_date,
           s.installment_amount AS amount_due_raw, p.payment_amount, p.payment_date
    FROM cb_loan_schedule s
    LEFT JOIN dates dd ON dd.raw = s.installment_due_date_raw
    LEFT JOIN loan_pay p ON p.mortgage_loan_id = s.mortgage_loan_id AND p.installment_no = s.installment_no
    UNION ALL
    SELECT 'CORECARD', st.statement_id, st.installment_no, st.due_date, st.minimum_amount_due,
           p.payment_amount, p.payment_date
    FROM numbered_statements st LEFT JOIN card_pay p ON p.statement_id = st.statement_id
),
owned AS (
    SELECT m.*, l.contract_no, l.product_code, l.branch_code_raw AS branch_raw, l.total_outstanding AS balance,
           nullif(regexp_replace(c.national_id, '^\s+|\s+$', '', 'g'), '') AS national_id
    FROM matched m
    LEFT JOIN cb_mortgage_loan l ON l.mortgage_loan_id = m.ref_id
    LEFT JOIN cb_customer c ON c.customer_id = l.customer_id
    WHERE m.source = 'COREBANK'
    UNION ALL
    SELECT m.*, a.account_no, a.card_type || ':' || a.product_type, a.issuing_branch_code_raw, a.current_balance,
           nullif(regexp_replace(u.national_id, '^\s+|\s+$', '', 'g'), '')
    FROM matched m
    LEFT JOIN cc_card_statement st ON st.statement_id = m.ref_id
    LEFT JOIN cc_card_account a ON a.card_account_id = st.card_account_id
    LEFT JOIN cc_user u ON u.cc_user_id = a.cc_user_id
    WHERE m.source = 'CORECARD'
),
loan_records AS (
    SELECT * FROM (
        SELECT *, nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '') AS nid,
               row_number() OVER (PARTITION BY nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '')
                                  ORDER BY customer_id DESC) AS rn
        FROM cb_customer) WHERE nid IS NOT NULL AND rn = 1
),
card_records AS (
    SELECT * FROM (
        SELECT *, nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '') AS nid,
               row_number() OVER (PARTITION BY nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '')
                                  ORDER BY cc_user_id DESC) AS rn
        FROM cc_user) WHERE nid IS NOT NULL AND rn = 1
),
dim_customer AS (
    SELECT coalesce(l.nid, c.nid) AS national_id,
           CASE WHEN l.nid IS NOT NULL THEN l.full_name ELSE c.full_name END AS full_name,
           CASE WHEN l.nid IS NOT NULL THEN l.phone ELSE c.mobile_number END AS phone,
           CASE WHEN l.nid IS NOT NULL THEN l.email ELSE c.email_address END AS email,
           CASE WHEN l.nid IS NOT NULL THEN l.address ELSE c.address END AS address,
           CAST(l.nid IS NOT NULL AS INTEGER) AS has_mortgage,
           CAST(c.nid IS NOT NULL AS INTEGER) AS has_credit_card,
           l.cif AS source_cif, c.cc_user_id AS source_cc_user_id
    FROM loan_records l FULL OUTER JOIN card_records c ON l.nid = c.nid
),
dim_product AS (
    SELECT 'COREBANK' AS product_source, code AS product_code, name AS product_name, CAST(NULL AS VARCHAR) AS card_type
    FROM (VALUES ('HOME', 'Vay thế chấp nhà'), ('CAR', 'Vay thế chấp ô tô'), ('BUSINESS', 'Vay kinh doanh')) v(code, name)
    UNION ALL
    SELECT DISTINCT 'CORECARD', card_type || ':' || product_type, card_type || ' ' || product_type, card_type
    FROM cc_card_account WHERE card_type IS NOT NULL AND product_type IS NOT NULL
),
checked AS (
    SELECT o.*,
           CASE WHEN o.national_id IS NULL OR o.national_id NOT IN (SELECT national_id FROM dim_customer) THEN 'no_customer'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_source = o.source AND p.product_code = o.product_code) THEN 'no_product'
                WHEN o.due_date IS NULL THEN 'no_due_date'
                WHEN o.due_date < DATE '2020-01-01' OR o.due_date > DATE '2034-12-31' THEN 'outside_calendar'
           END AS reason
    FROM owned o
),
facts_base AS (
    SELECT c.source AS product_source, c.contract_no, c.installment_no, c.national_id, c.product_code,
           b.master_code AS branch_code_clean, c.due_date, c.payment_date,
           CAST(trunc(coalesce(c.amount_due_raw, 0)) AS BIGINT) AS amount_due,
           CAST(trunc(coalesce(c.payment_amount, 0)) AS BIGINT) AS amount_paid,
           CAST(trunc(coalesce(c.balance, 0)) AS BIGINT) AS total_outstanding
    FROM checked c LEFT JOIN branch_resolved b ON b.raw IS NOT DISTINCT FROM c.branch_raw
    WHERE c.reason IS NULL
),
facts AS (
    SELECT *, greatest(amount_due - amount_paid, 0) AS amount_remaining,
           CAST(CASE WHEN payment_date IS NOT NULL THEN greatest(payment_date - due_date, 0)
                     WHEN due_date < DATE '2024-12-31' THEN DATE '2024-12-31' - due_date ELSE 0 END AS INTEGER) AS dpd,
           CASE WHEN payment_date IS NOT NULL THEN CASE WHEN amount_paid >= amount_due THEN 'PAID' ELSE 'PARTIAL' END
                WHEN due_date < DATE '2024-12-31' THEN 'OVERDUE' ELSE 'PENDING' END AS status
    FROM facts_base
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY national_id, contract_no
            ORDER BY due_date DESC, installment_no DESC, dpd DESC, amount_due DESC, total_outstanding DESC,
                     product_source DESC, product_code DESC, branch_code_clean DESC) AS rn
        FROM facts WHERE dpd > 0) WHERE rn = 1
),
behavior AS (
    SELECT national_id, contract_no,
           CAST(count(*) FILTER (WHERE due_date >= DATE '2024-06-30' AND status IN ('OVERDUE', 'PARTIAL')) AS INTEGER) AS num_overdue_6m,
           CAST(coalesce(max(dpd) FILTER (WHERE due_date >= DATE '2024-06-30'), 0) AS INTEGER) AS max_dpd_6m
    FROM facts GROUP BY national_id, contract_no
),
task_base AS (
    SELECT l.national_id, c.full_name AS customer_name, c.phone, c.email, l.contract_no, l.product_source,
           l.product_code, l.branch_code_clean, br.branch_name, l.total_outstanding, l.amount_due AS amount_due_current,
           l.dpd AS dpd_current,
           CASE WHEN l.dpd IS NULL OR l.dpd <= 0 THEN 'ON_TIME' WHEN l.dpd < 10 THEN 'A' WHEN l.dpd < 20 THEN 'B'
                WHEN l.dpd < 30 THEN 'C' ELSE 'D' END AS dpd_bucket,
           CASE WHEN l.dpd IS NULL OR l.dpd <= 0 THEN 'NONE' WHEN l.dpd < 10 THEN 'EMAIL' WHEN l.dpd < 20 THEN 'SMS'
                WHEN l.dpd < 30 THEN 'CALL' ELSE 'FIELD' END AS assigned_channel,
           coalesce(b.num_overdue_6m, 0) AS num_overdue_6m, coalesce(b.max_dpd_6m, 0) AS max_dpd_6m
    FROM latest l
    LEFT JOIN behavior b ON b.national_id = l.national_id AND b.contract_no = l.contract_no
    JOIN dim_customer c ON c.national_id = l.national_id
    JOIN dim_product p ON p.product_source = l.product_source AND p.product_code = l.product_code
    JOIN branch_master br ON br.branch_code_clean = l.branch_code_clean
),
bounds AS (
    SELECT min(num_overdue_6m)::DOUBLE AS mn_o, max(num_overdue_6m)::DOUBLE AS mx_o,
           min(max_dpd_6m)::DOUBLE AS mn_d, max(max_dpd_6m)::DOUBLE AS mx_d FROM task_base
),
scored AS (
    SELECT t.*, round_even((
        20.0::DOUBLE * CASE WHEN mx_o = mn_o THEN 0.0 ELSE (num_overdue_6m - mn_o) / (mx_o - mn_o) * 100.0 END
        + 25.0::DOUBLE * CASE WHEN mx_d = mn_d THEN 0.0 ELSE (max_dpd_6m - mn_d) / (mx_d - mn_d) * 100.0 END
        + 0.5::DOUBLE * dpd_current
        + 10.0::DOUBLE * CASE WHEN total_outstanding < 100000000 THEN 10 WHEN total_outstanding < 500000000 THEN 30
                              WHEN total_outstanding < 1000000000 THEN 60 ELSE 100 END
        + 5.0::DOUBLE * CASE WHEN upper(product_source) = 'COREBANK' THEN 10 ELSE 5 END) * 100.0, 0) / 100.0 AS risk_score
    FROM task_base t, bounds
),
ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY risk_score DESC) AS INTEGER) AS priority_rank,
           CASE assigned_channel WHEN 'EMAIL' THEN 'EMAIL_SMS' WHEN 'SMS' THEN 'EMAIL_SMS' WHEN 'CALL' THEN 'CALL'
                WHEN 'FIELD' THEN 'FIELD' END AS team
    FROM scored
),
collectors AS (
    SELECT s.*, b.master_code AS branch_code_clean,
           greatest(coalesce(s.max_daily_cases, 0), 0) AS capacity
    FROM collector_staff s LEFT JOIN branch_resolved b ON b.raw IS NOT DISTINCT FROM s.branch_code_raw
),
pools AS (
    SELECT team, branch_code_clean AS pool_branch, count(*) AS n_collectors, sum(capacity) AS capacity
    FROM collectors WHERE is_active = 1 GROUP BY team, branch_code_clean
),
fallbacks AS (
    SELECT team, arg_min(branch_code_clean, collector_staff_id) AS fallback_branch
    FROM collectors WHERE is_active = 1 GROUP BY team
),
pooled AS (
    SELECT r.*,
           CASE WHEN r.team IS NULL THEN NULL WHEN p.team IS NOT NULL THEN coalesce(r.branch_code_clean, (SELECT code FROM default_branch))
                ELSE f.fallback_branch END AS pool_branch,
           (r.team IS NOT NULL AND p.team IS NULL AND f.fallback_branch IS NOT NULL) AS is_fallback
    FROM ranked r
    LEFT JOIN pools p ON p.team = r.team AND p.pool_branch = coalesce(r.branch_code_clean, (SELECT code FROM default_branch))
    LEFT JOIN fallbacks f ON f.team = r.team
),
positioned AS (
    SELECT *, CASE WHEN pool_branch IS NOT NULL THEN row_number() OVER (PARTITION BY team, pool_branch
                   ORDER BY priority_rank, contract_no, national_id) END AS position
    FROM pooled
),
slots AS (
    SELECT team, branch_code_clean AS pool_branch, collector_code, collector_name,
           row_number() OVER (PARTITION BY team, branch_code_clean ORDER BY pass_no, collector_staff_id) AS position
    FROM (SELECT *, unnest(range(1, capacity + 1)) AS pass_no FROM collectors WHERE is_active = 1 AND capacity > 0)
),
tasks AS (
    SELECT DATE '2024-12-31' AS snapshot_date, p.national_id, p.customer_name, p.phone, p.email, p.contract_no,
           p.product_source, p.product_code, p.branch_code_clean, p.branch_name, p.total_outstanding,
           p.amount_due_current, p.dpd_current, p.dpd_bucket, p.assigned_channel, p.num_overdue_6m, p.max_dpd_6m,
           p.risk_score, p.priority_rank, s.collector_code, s.collector_name, 'PENDING' AS task_status,
           1 AS config_id, p.team, p.pool_branch, p.is_fallback
    FROM positioned p
    LEFT JOIN slots s ON s.team = p.team AND s.pool_branch = p.pool_branch AND s.position = p.position
),
valid_changes AS (
    SELECT * FROM task_status_log
    WHERE snapshot_date = DATE '2024-12-31' AND new_status IN ('PENDING', 'IN_PROGRESS', 'DONE', 'SKIPPED')
),
winners AS (
    SELECT contract_no, new_status, change_id FROM (
        SELECT contract_no, new_status, change_id,
               row_number() OVER (PARTITION BY contract_no ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM valid_changes) WHERE rn = 1
),
updated AS (
    SELECT t.* REPLACE (coalesce(w.new_status, t.task_status) AS task_status), w.change_id AS last_change_id
    FROM tasks t LEFT JOIN winners w ON w.contract_no = t.contract_no
),
whatif_bounds AS (
    SELECT min(num_overdue_6m)::DOUBLE AS mn_o, max(num_overdue_6m)::DOUBLE AS mx_o,
           min(max_dpd_6m)::DOUBLE AS mn_d, max(max_dpd_6m)::DOUBLE AS mx_d FROM tasks
),
whatif_scored AS (
    SELECT t.*, round_even((
        20.0::DOUBLE * CASE WHEN mx_o = mn_o THEN 0.0 ELSE (num_overdue_6m - mn_o) / (mx_o - mn_o) * 100.0 END
        + 25.0::DOUBLE * CASE WHEN mx_d = mn_d THEN 0.0 ELSE (max_dpd_6m - mn_d) / (mx_d - mn_d) * 100.0 END
        + 0.5::DOUBLE * dpd_current
        + 30.0::DOUBLE * CASE WHEN total_outstanding < 100000000 THEN 10 WHEN total_outstanding < 500000000 THEN 30
                              WHEN total_outstanding < 1000000000 THEN 60 ELSE 100 END
        + 5.0::DOUBLE * CASE WHEN upper(product_source) = 'COREBANK' THEN 10 ELSE 5 END) * 100.0, 0) / 100.0 AS new_score
    FROM tasks t, whatif_bounds
),
deltas AS (
    SELECT national_id, contract_no, customer_name, dpd_current, total_outstanding,
           risk_score AS old_risk_score, priority_rank AS old_priority_rank, new_score AS risk_score,
           CAST(rank() OVER (ORDER BY new_score DESC) AS INTEGER) AS priority_rank, assigned_channel
    FROM whatif_scored
),
deltas_full AS (
    SELECT *, CAST(old_priority_rank - priority_rank AS INTEGER) AS rank_delta,
           round_even((risk_score - old_risk_score) * 100.0, 0) / 100.0 AS score_delta
    FROM deltas
),
top20 AS (
    SELECT *, CAST(sign(rank_delta) AS INTEGER) AS direction,
           CAST(row_number() OVER (ORDER BY priority_rank, contract_no, national_id) AS INTEGER) AS position
    FROM deltas_full ORDER BY priority_rank, contract_no, national_id LIMIT 20
),
months AS (SELECT last_day(CAST(DATE '2023-12-01' + to_months(CAST(i AS INTEGER)) AS DATE)) AS m FROM range(13) t(i)),
dated_payments AS (
    SELECT 'COREBANK' AS source, mortgage_loan_id AS ref_id, installment_no AS number, payment_amount, d.d
    FROM cb_payment_transaction LEFT JOIN dates d ON d.raw = payment_date_raw
    UNION ALL
    SELECT 'CORECARD', statement_id, 0, payment_amount, d.d
    FROM cc_card_payment LEFT JOIN dates d ON d.raw = payment_date_raw
),
paid_by_month AS (
    SELECT m, source, ref_id, number, sum(payment_amount) AS amount, max(d) AS paid_on
    FROM dated_payments JOIN months ON d IS NULL OR d <= m GROUP BY ALL
),
month_facts AS (
    SELECT months.m, c.source, c.product_code, c.national_id, c.contract_no, c.ref_id, c.installment_no, c.due_date,
           greatest(CAST(trunc(coalesce(c.amount_due_raw, 0)) AS BIGINT) - CAST(trunc(coalesce(p.amount, 0)) AS BIGINT), 0) AS remaining,
           CASE WHEN p.paid_on IS NOT NULL THEN greatest(p.paid_on - c.due_date, 0)
                WHEN c.due_date < months.m THEN months.m - c.due_date ELSE 0 END AS dpd
    FROM checked c CROSS JOIN months
    LEFT JOIN paid_by_month p ON p.m = months.m AND p.source = c.source AND p.ref_id = c.ref_id
        AND p.number = CASE WHEN c.source = 'CORECARD' THEN 0 ELSE c.installment_no END
    WHERE c.reason IS NULL
),
month_late AS (
    SELECT m, national_id, contract_no, dpd FROM (
        SELECT *, row_number() OVER (PARTITION BY m, national_id, contract_no
                                     ORDER BY due_date DESC, installment_no DESC, dpd DESC) AS rn
        FROM month_facts WHERE dpd > 0) WHERE rn = 1
)
