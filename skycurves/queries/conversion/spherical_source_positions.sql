WITH sums AS (
    SELECT matchid,
        sum(cos(radians(dec)) * cos(radians(ra))) AS x,
        sum(cos(radians(dec)) * sin(radians(ra))) AS y,
        sum(sin(radians(dec))) AS z
    FROM assign_match_ids
    GROUP BY matchid
),
centres AS (
    SELECT matchid, (degrees(atan2(y, x)) + 360) % 360 AS ra,
        degrees(atan2(z, sqrt(x * x + y * y))) AS dec
    FROM sums
    WHERE sqrt(x * x + y * y + z * z) >= 1e-6
)
SELECT matchid, centre.ra, centre.dec, count(*) AS nrec,
    CASE WHEN count(DISTINCT (seen.ra, seen.dec)) > 1
        THEN sqrt(avg(pow(separation(seen, centre), 2))) END AS scatter_arcsec
FROM centres centre
JOIN assign_match_ids seen USING (matchid)
GROUP BY matchid, centre.ra, centre.dec
