SELECT site_id, arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch_id,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
    last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (outcome = 'success') OVER in_order AS successes,
        lead(fetched_at) OVER in_order AS next_at
    FROM fetches
    WINDOW in_order AS (PARTITION BY site_id ORDER BY fetched_at, fetch_id)
)
WHERE outcome != 'success'
GROUP BY site_id, successes
HAVING failures >= 3
