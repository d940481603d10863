SELECT dpd_bucket, count(*) AS cnt FROM tasks GROUP BY dpd_bucket ORDER BY dpd_bucket
