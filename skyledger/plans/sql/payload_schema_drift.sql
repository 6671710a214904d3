SELECT key AS member_name,
    CASE WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
        WHEN type = 'DOUBLE' THEN 'float'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END AS json_type,
    count(*) AS records, min(record_ts) AS first_seen, max(record_ts) AS last_seen,
    key IN ('time', 'interval', 'temperature', 'windspeed', 'winddirection', 'is_day',
        'weathercode') AS in_schema
FROM payloads JOIN outer_members USING (object)
GROUP BY ALL
