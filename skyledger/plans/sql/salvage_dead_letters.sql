WITH meant AS (
    SELECT object, replace(lower(key), '_', '') AS name,
        trim(any_value(value::JSON ->> '$')) AS text
    FROM outer_members
    WHERE type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY object, name
    HAVING count(*) = 1
),
forgiven AS (
    SELECT object,
        max(try_strptime(text[:10] || text[12:16], '%Y-%m-%d%H:%M')) FILTER (name = 'time'
            AND regexp_full_match(text, '\d{4}-\d\d-\d\d[Tt ]([01]\d|2[0-3]):\d\d(:[0-5]\d)?Z?'))
            AS time_utc,
        max(try_cast(text AS DOUBLE)) FILTER (name = 'temperature') AS temperature,
        max(try_cast(text AS DOUBLE)) FILTER (name = 'windspeed') AS windspeed
    FROM meant
    GROUP BY object
)
SELECT record_partition, record_offset,
    if(time_text IS NULL OR e.temperature IS NULL OR e.windspeed IS NULL,
        'missing_field', 'bad_time') AS reject_reason,
    f.time_utc, f.temperature, f.windspeed
FROM topic_events AS e JOIN forgiven AS f USING (object)
WHERE NOT accepted AND f.time_utc IS NOT NULL
    AND f.temperature BETWEEN -80 AND 60 AND f.windspeed BETWEEN 0 AND 200
