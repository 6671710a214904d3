SELECT site_id, window_start, count(*) AS revisions,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
    arg_min_null(avg_temperature, batch_id) AS first_avg_temperature,
    arg_max_null(avg_temperature, batch_id) AS last_avg_temperature,
    max(abs(avg_temperature - before)) FILTER (isfinite(avg_temperature) AND isfinite(before))
        AS largest_step
FROM (
    SELECT *,
        lag(avg_temperature) OVER (PARTITION BY site_id, window_start ORDER BY batch_id) AS before
    FROM site_revisions
)
GROUP BY ALL
HAVING revisions >= 2
