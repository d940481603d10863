SELECT CAST(row_number() OVER (ORDER BY collector_staff_id) AS INTEGER) AS collector_sk, collector_code, collector_name, team, branch_code_clean, max_daily_cases, email, phone, is_active FROM collectors
