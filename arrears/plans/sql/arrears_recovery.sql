SELECT month_end, assigned_channel, count(*) AS n_tasks, count(*) FILTER (WHERE before > after) AS n_paying,
       sum(before) AS arrears, sum(before) - sum(after) AS recovered, (sum(before) - sum(after)) / nullif(sum(before), 0) AS recovery_rate
FROM (
    SELECT l.m AS month_end, CASE WHEN l.dpd < 10 THEN 'EMAIL' WHEN l.dpd < 20 THEN 'SMS' WHEN l.dpd < 30 THEN 'CALL' ELSE 'FIELD' END AS assigned_channel,
           coalesce(sum(f.remaining) FILTER (WHERE f.m = l.m), 0) AS before, coalesce(sum(f.remaining) FILTER (WHERE f.m > l.m), 0) AS after
    FROM month_late l LEFT JOIN month_facts f ON f.national_id = l.national_id AND f.contract_no IS NOT DISTINCT FROM l.contract_no
        AND f.due_date < l.m AND f.m IN (l.m, last_day(l.m + 1))
    WHERE l.m < DATE '2024-12-31' GROUP BY l.m, l.dpd, l.national_id, l.contract_no)
GROUP BY ALL
