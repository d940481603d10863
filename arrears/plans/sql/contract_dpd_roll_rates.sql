SELECT later AS month_end, left(product, 8) AS product_source, substr(product, 9) AS product_code,
       ['ON_TIME', 'A', 'B', 'C'][a + 1] AS from_bucket, count(*) AS n_contracts,
       count(*) FILTER (WHERE b = a + 1) AS n_next, count(*) FILTER (WHERE b > a) AS n_worse,
       count(*) FILTER (WHERE b = a + 1) / count(*) AS roll_rate
FROM (
    SELECT e.m AS later, c.product,
           CASE WHEN x.dpd IS NULL THEN 0 WHEN x.dpd < 10 THEN 1 WHEN x.dpd < 20 THEN 2 WHEN x.dpd < 30 THEN 3 ELSE 4 END AS a,
           CASE WHEN y.dpd IS NULL THEN 0 WHEN y.dpd < 10 THEN 1 WHEN y.dpd < 20 THEN 2 WHEN y.dpd < 30 THEN 3 ELSE 4 END AS b
    FROM months s JOIN months e ON e.m = last_day(s.m + 1)
    JOIN (SELECT national_id, contract_no, min(due_date) AS first_due, min(source || product_code) AS product
          FROM checked WHERE reason IS NULL GROUP BY ALL) c ON c.first_due <= s.m
    LEFT JOIN month_late x ON x.m = s.m AND x.national_id = c.national_id AND x.contract_no IS NOT DISTINCT FROM c.contract_no
    LEFT JOIN month_late y ON y.m = e.m AND y.national_id = c.national_id AND y.contract_no IS NOT DISTINCT FROM c.contract_no)
WHERE a < 4 GROUP BY ALL
