SELECT count(*) FILTER (WHERE priority_rank <> old_priority_rank) AS rank_changes, count(*) FILTER (WHERE assigned_channel <> CASE WHEN dpd_current IS NULL OR dpd_current <= 0 THEN 'NONE' WHEN dpd_current < 10 THEN 'EMAIL' WHEN dpd_current < 20 THEN 'SMS' WHEN dpd_current < 30 THEN 'CALL' ELSE 'FIELD' END) AS channel_changes FROM deltas_full
