WITH target AS (
    SELECT site_id, time_utc, struct_pack(temperature, windspeed, weathercode) AS before
    FROM observed
),
source AS (
    SELECT owner_id AS site_id, time_utc,
        arg_max(struct_pack(temperature, windspeed, weathercode), arrival) AS after
    FROM topic_events JOIN site_owners USING (lat, lon)
    WHERE plausible AND located
    GROUP BY owner_id, time_utc
)
SELECT site_id, time_utc, unnest(coalesce(after, before)),
    CASE WHEN before IS NULL THEN 'inserted'
        WHEN after IS NOT NULL AND after IS DISTINCT FROM before THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM target FULL JOIN source USING (site_id, time_utc)
