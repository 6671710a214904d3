-- Terms that the other statements in this folder build on. They are written for plainness, not for
-- speed, and share no logic with the Spark code that they test.
WITH
payloads AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM (SELECT *, try(decode(record_value)) AS text FROM topic_records)
),
bodies AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM (SELECT *, response_body AS text FROM api_responses)
),
-- The members of every object above, the last of each name, and then of the objects inside those.
outer_members AS (
    SELECT object, m.key, m.value::VARCHAR AS value, m.type
    FROM (SELECT object FROM payloads UNION SELECT body FROM bodies), json_each(object) AS m
    QUALIFY row_number() OVER (PARTITION BY object, m.key ORDER BY m.id DESC) = 1
),
members AS (
    SELECT * FROM outer_members
    UNION
    SELECT object, m.key, m.value::VARCHAR, m.type
    FROM (SELECT DISTINCT value AS object FROM outer_members WHERE type = 'OBJECT'),
        json_each(object) AS m
    QUALIFY row_number() OVER (PARTITION BY object, m.key ORDER BY m.id DESC) = 1
),
typed_members AS (
    SELECT *,
        CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS INTEGER) END AS as_int,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR value IN ('"NaN"', '"Infinity"', '"-Infinity"')
            THEN try_cast(trim(value, '"') AS DOUBLE) END AS as_double
    FROM members
),
fields AS (
    SELECT object,
        max(value::JSON ->> '$') FILTER (key = 'time') AS time_text,
        max(as_int) FILTER (key = 'interval') AS interval_seconds,
        max(as_double) FILTER (key = 'temperature') AS temperature,
        max(as_double) FILTER (key = 'windspeed') AS windspeed,
        max(as_double) FILTER (key = 'winddirection') AS winddirection,
        max(as_int) FILTER (key = 'is_day') AS is_day,
        max(as_int) FILTER (key = 'weathercode') AS weathercode,
        max(as_double) FILTER (key = 'timestamp') AS fetched_epoch,
        max(value) FILTER (key = 'location') AS location,
        max(as_double) FILTER (key = 'lat') AS own_lat,
        max(as_double) FILTER (key = 'lon') AS own_lon
    FROM typed_members
    GROUP BY object
),
fetch_outcomes AS (
    SELECT b.*, m.value AS object,
        CASE WHEN fetch_error IS NOT NULL OR http_status IS NULL THEN 'network'
            WHEN http_status BETWEEN 400 AND 599 THEN 'http'
            WHEN body IS NULL OR m.type != 'OBJECT' THEN 'body'
            ELSE 'success' END AS outcome
    FROM bodies AS b LEFT JOIN members AS m ON m.object = body AND m.key = 'current_weather'
),
raw_readings AS (
    SELECT 'topic' AS origin, p.*, f.* EXCLUDE (object), l.own_lat AS lat, l.own_lon AS lon
    FROM payloads AS p
    LEFT JOIN fields AS f USING (object)
    LEFT JOIN fields AS l ON l.object = f.location
    UNION ALL BY NAME
    SELECT 'response' AS origin, o.*, f.* EXCLUDE (object)
    FROM fetch_outcomes AS o LEFT JOIN fields AS f ON f.object = o.object AND outcome = 'success'
    UNION ALL BY NAME
    SELECT DISTINCT ON (reading_id) 'archive' AS origin, *, coords.lat, coords.lon
    FROM reading_archive
),
readings AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
            AND NOT starts_with(time_text, '0000')
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M') END AS time_utc,
        timezone('Asia/Ho_Chi_Minh', timezone('UTC', time_utc)) AS local_time,
        time_bucket(INTERVAL 5 MINUTE, local_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end,
        (record_ts, record_partition, record_offset) AS arrival,
        time_utc IS NOT NULL AND temperature IS NOT NULL AND windspeed IS NOT NULL AS accepted,
        accepted AND temperature BETWEEN -80 AND 60 AND windspeed BETWEEN 0 AND 200
            AND isfinite(temperature + windspeed) AS plausible,
        lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND isfinite(lat + lon) AS located,
        CASE WHEN windspeed < 5 THEN 'low' WHEN windspeed < 15 THEN 'medium' ELSE 'high' END
            AS wind_level,
        CASE WHEN is_day = 1 THEN 'day' ELSE 'night' END AS day_night,
        CASE WHEN weathercode = 0 THEN 'clear'
            WHEN weathercode IN (1, 2, 3) THEN 'cloudy'
            WHEN weathercode IN (45, 48) THEN 'fog'
            WHEN weathercode IN (51, 53, 55) THEN 'drizzle'
            WHEN weathercode IN (61, 63, 65) THEN 'rain'
            ELSE 'unknown' END AS weather_category
    FROM raw_readings
),
topic_events AS (SELECT * FROM readings WHERE origin = 'topic'),
fetches AS (SELECT * FROM readings WHERE origin = 'response'),
archived AS (SELECT * FROM readings WHERE origin = 'archive'),
observed AS (
    SELECT * FROM archived
    WHERE plausible AND site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, time_utc ORDER BY reading_id) = 1
),
located_sites AS (
    SELECT * FROM poll_sites WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
site_owners AS (SELECT lat, lon, min(site_id) AS owner_id FROM poll_sites GROUP BY lat, lon),
site_distances AS (
    SELECT a.site_id, b.site_id AS other_id,
        2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))
            AS km
    FROM located_sites AS a JOIN located_sites AS b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE a.site_id != b.site_id
),
topic_windows AS (
    SELECT window_start, window_end, count(*) AS readings,
        avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
        max(temperature) AS max_temperature, max(windspeed) AS max_windspeed,
        arg_min(wind_level, arrival) AS wind_level, arg_min(day_night, arrival) AS day_night,
        arg_min(weather_category, arrival) AS weather_category
    FROM topic_events WHERE accepted
    GROUP BY window_start, window_end
),
location_windows AS (
    SELECT lat, lon, window_start, window_end, count(*) AS readings,
        avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
        max(temperature) AS max_temperature, max(windspeed) AS max_windspeed,
        arg_min(wind_level, arrival) AS wind_level, arg_min(day_night, arrival) AS day_night,
        arg_min(weather_category, arrival) AS weather_category
    FROM topic_events WHERE accepted AND located
    GROUP BY lat, lon, window_start, window_end
),
archive_windows AS (
    SELECT window_start, window_end,
        avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
        max(temperature) AS max_temperature, max(windspeed) AS max_windspeed,
        arg_min(wind_level, reading_id) AS wind_level, arg_min(day_night, reading_id) AS day_night,
        arg_min(weather_category, reading_id) AS weather_category
    FROM archived WHERE accepted
    GROUP BY window_start, window_end
),
site_revisions AS (SELECT DISTINCT ON (site_id, window_start, batch_id) * FROM site_window_log),
current_site_windows AS (
    SELECT * FROM site_revisions
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY site_id, window_start)
)
