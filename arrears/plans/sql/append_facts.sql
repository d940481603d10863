SELECT product_source, count(*) AS n_rows FROM facts GROUP BY product_source
