SELECT window_start, window_end, count(s.window_start) AS stored_rows,
    CASE WHEN stored_rows = 0 THEN 'missing'
        WHEN bool_or(
            s.avg_temperature BETWEEN a.avg_temperature - 0.05 AND a.avg_temperature + 0.05
            AND s.avg_windspeed BETWEEN a.avg_windspeed - 0.05 AND a.avg_windspeed + 0.05
            AND s.max_temperature BETWEEN a.max_temperature - 0.05 AND a.max_temperature + 0.05
            AND s.max_windspeed BETWEEN a.max_windspeed - 0.05 AND a.max_windspeed + 0.05
        ) THEN 'confirmed'
        ELSE 'differs' END AS status
FROM archive_windows AS a LEFT JOIN stream_aggregates AS s USING (window_start, window_end)
GROUP BY window_start, window_end
