SELECT 'latest' AS snapshot, * FROM latest_snapshot
UNION ALL
SELECT 'week_ago', * FROM snapshot_days_before
