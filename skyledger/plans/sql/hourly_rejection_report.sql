SELECT record_partition, date_trunc('hour', record_ts) AS hour_utc, count(*) AS records,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (object IS NULL) AS malformed,
    count(*) FILTER (object IS NOT NULL AND NOT complete) AS missing_field,
    count(*) FILTER (complete AND time_utc IS NULL) AS bad_time,
    count(*) FILTER (accepted) AS accepted,
    count(*) FILTER (accepted AND NOT plausible) AS implausible
FROM (
    SELECT *,
        time_text IS NOT NULL AND temperature IS NOT NULL AND windspeed IS NOT NULL AS complete
    FROM topic_events
)
GROUP BY record_partition, hour_utc
