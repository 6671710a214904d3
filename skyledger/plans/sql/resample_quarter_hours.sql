WITH grid AS (
    SELECT DISTINCT site_id,
        time_bucket(INTERVAL 15 MINUTE, time_utc) + to_minutes(unnest(range(0, 195, 15))) AS slot
    FROM observed
),
bracketed AS (
    SELECT g.site_id, slot, a, b,
        if(a.time_utc = slot, 0, epoch(slot - a.time_utc) / epoch(b.time_utc - a.time_utc)) AS part
    FROM grid AS g
    ASOF JOIN observed AS a ON a.site_id = g.site_id AND slot >= a.time_utc
    ASOF JOIN observed AS b ON b.site_id = g.site_id AND slot <= b.time_utc
)
SELECT site_id, slot AS time_utc,
    a.temperature * (1 - part) + b.temperature * part AS temperature,
    a.windspeed * (1 - part) + b.windspeed * part AS windspeed,
    a.time_utc != slot AS interpolated
FROM bracketed
WHERE b.time_utc <= a.time_utc + INTERVAL 180 MINUTE
