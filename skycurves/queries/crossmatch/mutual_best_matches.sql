WITH centres AS (
    SELECT family_id, avg(ra) AS ra, avg(dec) AS dec
    FROM global_families
    JOIN source_positions USING (matchid)
    GROUP BY family_id
)
SELECT family_id, objid, separation(f, o) AS sep_arcsec,
    count(*) OVER (PARTITION BY family_id) AS n_objects_near,
    count(*) OVER (PARTITION BY objid) AS n_families_near
FROM centres f
JOIN valid_objects o ON f.dec BETWEEN o.dec - 0.005 AND o.dec + 0.005 AND separation(f, o) < 2
QUALIFY row_number() OVER (PARTITION BY family_id ORDER BY sep_arcsec, objid) = 1
    AND row_number() OVER (PARTITION BY objid ORDER BY sep_arcsec, family_id) = 1
