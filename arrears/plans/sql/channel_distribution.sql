SELECT assigned_channel, count(*) AS cnt FROM tasks GROUP BY assigned_channel
