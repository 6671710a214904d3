SELECT record_partition, lag(record_offset) OVER in_order + 1 AS first_missing,
    record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_records,
    lag(record_ts) OVER in_order AS ts_before, record_ts AS ts_after
FROM topic_records
WINDOW in_order AS (PARTITION BY record_partition ORDER BY record_offset)
QUALIFY missing_records > 0
