WITH placed AS (
    SELECT * EXCLUDE (zone), (dec + 90) / (60e0 / 3600) AS f FROM build_object_light_curves
),
zoned AS (
    SELECT *, floor(f)::BIGINT AS zone, 0 AS dup FROM placed
    UNION ALL
    SELECT *, floor(f)::BIGINT - 1, 1 FROM placed WHERE f - floor(f) < 1e0 / 12
    UNION ALL
    SELECT *, floor(f)::BIGINT + 1, 1 FROM placed WHERE 1 - (f - floor(f)) < 1e0 / 12
)
SELECT objid, zone, dup, ra, dec, mean_mag_g, mean_mag_r, mean_mag_i,
    nobs_g, nobs_r, nobs_i, expid_g, expid_r, expid_i
FROM zoned
