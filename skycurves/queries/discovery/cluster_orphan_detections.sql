WITH RECURSIVE orphans AS MATERIALIZED (
    SELECT DISTINCT *
    FROM assign_match_ids
    WHERE det_id NOT IN (SELECT det_id FROM catalog_match_all WHERE origin = 'current')
),
links AS MATERIALIZED (
    SELECT a.det_id AS id1, b.det_id AS id2
    FROM orphans a
    JOIN orphans b ON a.dec BETWEEN b.dec - 0.005 AND b.dec + 0.005 AND separation(a, b) < 1
),
reached (origin, id) AS (
    SELECT id1, id1 FROM links GROUP BY id1 HAVING min(id2) = id1
    UNION
    SELECT origin, id2 FROM reached JOIN links ON id1 = id
),
labelled AS (SELECT id AS det_id, min(origin) AS group_id FROM reached GROUP BY id)
SELECT group_id, count(*) AS n_detections, count(DISTINCT expid) AS n_exposures,
    count(DISTINCT matchid) AS n_sources, arg_min(ra, det_id) AS ra, arg_min(dec, det_id) AS dec,
    min(mjd) AS first_mjd, max(mjd) AS last_mjd
FROM orphans
JOIN labelled USING (det_id)
GROUP BY group_id
