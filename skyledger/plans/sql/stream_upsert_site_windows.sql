SELECT * EXCLUDE (is_new),
    CASE WHEN count(*) OVER same_key = 2 THEN 'replaced'
        WHEN is_new THEN 'inserted' ELSE 'kept' END AS outcome
FROM (
    SELECT * EXCLUDE (batch_id), false AS is_new FROM current_site_windows
    UNION ALL
    SELECT owner_id, w.* EXCLUDE (lat, lon, readings), true
    FROM location_windows AS w JOIN site_owners USING (lat, lon)
)
WINDOW same_key AS (PARTITION BY site_id, window_start)
QUALIFY is_new = max(is_new) OVER same_key
