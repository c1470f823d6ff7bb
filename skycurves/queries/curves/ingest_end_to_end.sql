WITH placed AS (SELECT *, (dec + 90) / (60e0 / 3600) AS f FROM curves_with_transients),
zoned AS (
    SELECT *, floor(f)::BIGINT AS zone, 0 AS dup FROM placed
    UNION ALL
    SELECT *, floor(f)::BIGINT - 1, 1 FROM placed WHERE f - floor(f) < 1e0 / 12
    UNION ALL
    SELECT *, floor(f)::BIGINT + 1, 1 FROM placed WHERE 1 - (f - floor(f)) < 1e0 / 12
)
SELECT matchid, zone, dup, * EXCLUDE (matchid, zone, dup, f)
FROM zoned
