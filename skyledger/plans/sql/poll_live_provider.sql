WITH polls AS (
    SELECT DISTINCT site_id, lat, lon,
        tick // CASE WHEN poll_seconds > 0 THEN poll_seconds ELSE 60 END AS period_number
    FROM poll_sites, (VALUES (0), (30), (60), (300)) AS ticks (tick)
)
SELECT time_text, interval_seconds, temperature, windspeed, winddirection, is_day, weathercode,
    epoch_us(fetched_at) / 1e6 AS fetched_epoch, lat, lon
FROM (SELECT * FROM fetches QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY lat, lon))
JOIN polls USING (lat, lon)
WHERE outcome = 'success' AND isfinite(lat) AND isfinite(lon)
