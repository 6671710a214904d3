WITH RECURSIVE hops AS (SELECT site_id, other_id FROM site_distances WHERE km <= 15),
reached (site_id, target) AS (
    SELECT site_id, site_id FROM located_sites
    UNION
    SELECT r.site_id, other_id FROM reached AS r JOIN hops AS h ON h.site_id = target
)
SELECT site_id, min(target) AS network_id, count(*) AS network_size,
    (SELECT count(*) FROM hops WHERE hops.site_id = reached.site_id) AS links
FROM reached
GROUP BY site_id
