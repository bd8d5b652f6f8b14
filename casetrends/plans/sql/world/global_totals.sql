SELECT coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM latest_snapshot
