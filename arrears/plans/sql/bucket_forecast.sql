, contracts AS (
    SELECT national_id, contract_no, min(due_date) AS first_due, min(source || product_code) AS product
    FROM checked WHERE reason IS NULL GROUP BY ALL
),
standing AS (
    SELECT c.product, c.national_id, c.contract_no, s.m,
           CASE WHEN x.dpd IS NULL THEN 0 WHEN x.dpd < 10 THEN 1 WHEN x.dpd < 20 THEN 2 WHEN x.dpd < 30 THEN 3 ELSE 4 END AS bucket
    FROM contracts c JOIN months s ON c.first_due <= s.m
    LEFT JOIN month_late x ON x.m = s.m AND x.national_id = c.national_id AND x.contract_no IS NOT DISTINCT FROM c.contract_no
),
moves AS (
    SELECT a.product, a.bucket AS a, b.bucket AS b, count(*) AS n FROM standing a
    JOIN standing b ON b.national_id = a.national_id AND b.contract_no IS NOT DISTINCT FROM a.contract_no AND b.m = last_day(a.m + 1)
    GROUP BY ALL
),
buckets AS (SELECT unnest([0, 1, 2, 3, 4]) AS b),
products AS (SELECT DISTINCT product FROM standing WHERE m = DATE '2024-12-31'),
chances AS (
    SELECT p.product, x.b AS a, y.b,
           coalesce(m.n / sum(m.n) OVER (PARTITION BY p.product, x.b),
                    CASE WHEN sum(m.n) OVER (PARTITION BY p.product, x.b) IS NULL AND x.b = y.b THEN 1 ELSE 0 END) AS chance
    FROM products p CROSS JOIN buckets x CROSS JOIN buckets y
    LEFT JOIN moves m ON m.product = p.product AND m.a = x.b AND m.b = y.b
),
state_0 AS (
    SELECT p.product, x.b, CAST((SELECT count(*) FROM standing s WHERE s.m = DATE '2024-12-31' AND s.product = p.product AND s.bucket = x.b) AS DOUBLE) AS n
    FROM products p CROSS JOIN buckets x
),
ahead AS (
    WITH RECURSIVE steps AS (
        SELECT 0 AS k, product, list(n ORDER BY b) AS held FROM state_0 GROUP BY product
        UNION ALL
        SELECT k + 1, s.product, [list_sum([held[a + 1] * m.into[b + 1][a + 1] for a in [0, 1, 2, 3, 4]]) for b in [0, 1, 2, 3, 4]]
        FROM steps s JOIN (SELECT product, list(shares ORDER BY b) AS into
                           FROM (SELECT product, b, list(chance ORDER BY a) AS shares FROM chances GROUP BY product, b) GROUP BY product) m
            ON m.product = s.product WHERE k < 12)
    SELECT * FROM steps WHERE k > 0
)
SELECT last_day(DATE '2024-12-01' + to_months(CAST(k AS INTEGER))) AS month_end, left(product, 8) AS product_source, substr(product, 9) AS product_code,
       ['ON_TIME', 'A', 'B', 'C', 'D'][b + 1] AS dpd_bucket, held[b + 1] AS n_expected
FROM ahead CROSS JOIN buckets
