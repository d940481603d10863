SELECT source, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_kept FROM checked WHERE reason IS NULL OR reason = 'outside_calendar' GROUP BY source
