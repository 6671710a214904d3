SELECT window_start + INTERVAL 5 MINUTE AS gap_start,
    lead(window_start) OVER (ORDER BY window_start) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 5 AS missing_windows
FROM stream_aggregates
WHERE epoch_us(window_start) % 300000000 = 0
QUALIFY missing_windows > 0
