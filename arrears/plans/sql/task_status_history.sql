, valid AS (
    SELECT DISTINCT contract_no, change_id, new_status, changed_at, received_at FROM task_status_log
    WHERE snapshot_date = DATE '2024-12-31' AND new_status IN ('PENDING', 'IN_PROGRESS', 'DONE', 'SKIPPED')
),
moments AS (SELECT DISTINCT contract_no, received_at FROM valid),
displayed AS (
    SELECT m.contract_no, m.received_at, arg_max(v.change_id, (v.changed_at, v.change_id)) AS change_id,
           arg_max(v.new_status, (v.changed_at, v.change_id)) AS task_status
    FROM moments m JOIN valid v ON v.contract_no = m.contract_no AND v.received_at <= m.received_at GROUP BY ALL
),
periods AS (SELECT contract_no, change_id, task_status, min(received_at) AS shown_from FROM displayed GROUP BY ALL),
all_periods AS (
    SELECT t.national_id, t.contract_no, CAST(NULL AS BIGINT) AS change_id, 'PENDING' AS task_status, CAST(NULL AS TIMESTAMP) AS shown_from
    FROM tasks t
    UNION ALL
    SELECT t.national_id, t.contract_no, p.change_id, p.task_status, p.shown_from FROM tasks t JOIN periods p USING (contract_no)
)
SELECT *, lead(shown_from) OVER (PARTITION BY national_id, contract_no ORDER BY shown_from NULLS FIRST) AS shown_to FROM all_periods
