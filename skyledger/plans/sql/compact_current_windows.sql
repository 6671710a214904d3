SELECT site_id, batch_id, count(*) OVER same_window AS revisions, * EXCLUDE (site_id, batch_id)
FROM site_revisions
WINDOW same_window AS (PARTITION BY site_id, window_start)
QUALIFY batch_id = max(batch_id) OVER same_window
