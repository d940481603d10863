SELECT source, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL OR reason = 'outside_calendar') AS rows_kept FROM checked GROUP BY source
