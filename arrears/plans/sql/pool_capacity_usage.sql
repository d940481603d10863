SELECT coalesce(p.team, u.team) AS team, coalesce(p.pool_branch, u.pool_branch) AS pool_branch, coalesce(p.n_collectors, 0) AS n_collectors, CAST(coalesce(p.capacity, 0) AS BIGINT) AS capacity, coalesce(u.n_tasks, 0) AS n_tasks, coalesce(u.n_fallback, 0) AS n_fallback, coalesce(u.n_assigned, 0) AS n_assigned, coalesce(u.n_tasks, 0) - coalesce(u.n_assigned, 0) AS n_unassigned FROM pools p FULL OUTER JOIN (SELECT team, pool_branch, count(*) AS n_tasks, count(*) FILTER (WHERE is_fallback) AS n_fallback, count(collector_code) AS n_assigned FROM tasks GROUP BY team, pool_branch) u ON u.team = p.team AND u.pool_branch = p.pool_branch
