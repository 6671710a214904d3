WITH old AS (
    SELECT window_start, window_end, count(*) AS old_rows, count(DISTINCT a) AS old_versions,
        any_value(a) AS version
    FROM stream_aggregates AS a
    GROUP BY ALL
),
counted AS (
    SELECT coalesce(o.window_start, w.window_start) AS window_start,
        coalesce(o.window_end, w.window_end) AS window_end,
        CASE WHEN readings IS NOT NULL THEN 'streamed'
            WHEN old_versions = 1 THEN 'settled' ELSE 'ambiguous' END AS status,
        coalesce(old_rows, 0) AS old_rows, coalesce(old_versions, 0) AS old_versions, version, w
    FROM old AS o
    FULL JOIN topic_windows AS w ON o.window_start = w.window_start AND o.window_end = w.window_end
)
SELECT * EXCLUDE (version, w), w.* EXCLUDE (window_start, window_end, readings)
FROM counted WHERE status = 'streamed'
UNION ALL BY NAME
SELECT * EXCLUDE (version, w), version.* EXCLUDE (window_start, window_end)
FROM counted WHERE status = 'settled'
UNION ALL BY NAME
SELECT * EXCLUDE (version, w) FROM counted WHERE status = 'ambiguous'
