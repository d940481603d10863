SELECT b.bin_order, b.label, (SELECT count(*) FROM deltas_full d WHERE d.old_risk_score > b.lo AND d.old_risk_score <= b.hi) AS old_count, (SELECT count(*) FROM deltas_full d WHERE d.risk_score > b.lo AND d.risk_score <= b.hi) AS new_count FROM (VALUES (1, '(0, 500]', 0, 500), (2, '(500, 1000]', 500, 1000), (3, '(1000, 1500]', 1000, 1500), (4, '(1500, 2000]', 1500, 2000), (5, '(2000, 2500]', 2000, 2500), (6, '(2500, 3000]', 2500, 3000), (7, '(3000, 4000]', 3000, 4000), (8, '(4000, 5000]', 4000, 5000), (9, '(5000, 7000]', 5000, 7000), (10, '(7000, 10000]', 7000, 10000)) b(bin_order, label, lo, hi) ORDER BY b.bin_order
