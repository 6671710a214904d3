SELECT site_id, fetched_at::DATE AS date_utc, count(*) AS fetches,
    count(*) FILTER (outcome = 'network') AS network_failures,
    count(*) FILTER (outcome = 'http') AS http_failures,
    count(*) FILTER (outcome = 'body') AS body_failures,
    count(*) FILTER (outcome = 'success') AS succeeded,
    list(elapsed_ms ORDER BY elapsed_ms)[(50 * count(elapsed_ms) + 99) // 100] AS p50_ms,
    list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM fetches
GROUP BY site_id, date_utc
