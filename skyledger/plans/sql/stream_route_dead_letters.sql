SELECT record_partition, record_offset, if(accepted, 'processed', 'dead_letter') AS destination,
    CASE WHEN object IS NULL THEN 'malformed'
        WHEN time_text IS NULL OR temperature IS NULL OR windspeed IS NULL THEN 'missing_field'
        WHEN time_utc IS NULL THEN 'bad_time' END AS reject_reason
FROM topic_events
