SELECT *, false AS recomputed
FROM stream_aggregates ANTI JOIN archive_windows USING (window_start, window_end)
UNION ALL
SELECT *, true FROM archive_windows
