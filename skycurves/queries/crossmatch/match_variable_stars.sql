WITH closest AS (
    SELECT star_id, objid, s.ra, s.dec, separation(s, o) AS sep_arcsec, nobs_g, nobs_r, nobs_i
    FROM valid_stars s
    JOIN build_object_light_curves o
        ON s.dec BETWEEN o.dec - 0.005 AND o.dec + 0.005 AND separation(s, o) < 2
    QUALIFY sep_arcsec <= min(sep_arcsec) OVER (PARTITION BY star_id) + 1e-6
)
SELECT * FROM closest QUALIFY objid = min(objid) OVER (PARTITION BY star_id)
