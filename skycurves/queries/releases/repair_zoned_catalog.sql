WITH placed AS (
    SELECT *, (dec + 90) / (60e0 / 3600) AS f, floor(f)::BIGINT AS home
    FROM (
        SELECT * EXCLUDE (zone, dup)
        FROM catalog_objects
        WHERE isfinite(ra + dec) AND ra >= 0 AND ra < 360 AND abs(dec) <= 90
        QUALIFY row_number() OVER (PARTITION BY objid ORDER BY dup NULLS LAST) = 1
    )
),
copies AS (
    SELECT *, home AS zone, 0 AS dup FROM placed
    UNION ALL
    SELECT *, home - 1, 1 FROM placed WHERE f - home < 1e0 / 12
    UNION ALL
    SELECT *, home + 1, 1 FROM placed WHERE 1 - (f - home) < 1e0 / 12
)
SELECT objid, ra, dec, zone, dup, gmeanpsfmag, rmeanpsfmag, imeanpsfmag FROM copies
