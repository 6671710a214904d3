SELECT site_id, site_name,
    (row_number() OVER (PARTITION BY site_id ORDER BY window_start DESC))::INTEGER AS recency,
    window_start, window_end, avg_temperature, avg_windspeed
FROM current_site_windows LEFT JOIN poll_sites USING (site_id)
QUALIFY recency <= 10
