WITH points AS (
    SELECT objid, 1 AS filterid, unnest(range(nobs_g))::INT AS point_index,
        unnest(expid_g) AS expid, unnest(mjd_g) AS mjd, unnest(mag_g)::DOUBLE AS mag,
        unnest(magerr_g)::DOUBLE AS magerr, unnest(fieldid_g) AS fieldid,
        unnest(catflags_g) AS catflags
    FROM build_object_light_curves
    UNION ALL
    SELECT objid, 2 AS filterid, unnest(range(nobs_r))::INT AS point_index,
        unnest(expid_r) AS expid, unnest(mjd_r) AS mjd, unnest(mag_r)::DOUBLE AS mag,
        unnest(magerr_r)::DOUBLE AS magerr, unnest(fieldid_r) AS fieldid,
        unnest(catflags_r) AS catflags
    FROM build_object_light_curves
    UNION ALL
    SELECT objid, 3 AS filterid, unnest(range(nobs_i))::INT AS point_index,
        unnest(expid_i) AS expid, unnest(mjd_i) AS mjd, unnest(mag_i)::DOUBLE AS mag,
        unnest(magerr_i)::DOUBLE AS magerr, unnest(fieldid_i) AS fieldid,
        unnest(catflags_i) AS catflags
    FROM build_object_light_curves
)
SELECT * EXCLUDE (catflags)
FROM points
WHERE catflags = 0 AND magerr > 0 AND mag IS NOT NULL AND mjd IS NOT NULL
