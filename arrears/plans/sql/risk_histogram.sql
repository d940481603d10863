SELECT bucket, cnt FROM (SELECT CASE WHEN risk_score < 20 THEN '0–20' WHEN risk_score < 40 THEN '20–40' WHEN risk_score < 60 THEN '40–60' WHEN risk_score < 80 THEN '60–80' WHEN risk_score < 100 THEN '80–100' ELSE '100+' END AS bucket, count(*) AS cnt, min(risk_score) AS low FROM tasks GROUP BY 1) ORDER BY low
