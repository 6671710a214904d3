SELECT window_start, window_end, coalesce(stored, 0) AS earlier_rows,
    readings IS NOT NULL AS replayed, w.* EXCLUDE (window_start, window_end, readings)
FROM (SELECT window_start, window_end, count(*) AS stored FROM stream_aggregates GROUP BY ALL)
FULL JOIN topic_windows AS w USING (window_start, window_end)
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
