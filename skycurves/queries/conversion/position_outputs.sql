WITH placed AS (
    SELECT *, (dec + 90) / (60e0 / 3600) AS f, floor(f)::BIGINT AS home,
        CASE WHEN f - home < 1e0 / 12 THEN home - 1
            WHEN 1 - (f - home) < 1e0 / 12 THEN home + 1 ELSE home END AS alt_zone,
        CASE WHEN ra - floor(ra) < 10e0 / 3600 THEN -1
            WHEN 1 - (ra - floor(ra)) < 10e0 / 3600 THEN 1 ELSE 0 END AS step
    FROM mean_positions
),
zoned AS (SELECT *, unnest(list_distinct([home, alt_zone])) AS zone FROM placed),
based AS (SELECT *, zone * 1000 + floor(ra)::BIGINT AS base FROM zoned)
SELECT replace(file_path, '.pytable', '_pos.parquet') AS out_path, matchid, is_transient,
    ra, dec, nrec, zone, alt_zone,
    unnest(list_distinct([base, base + step])) AS subzone, base + step AS alt_subzone
FROM based
JOIN matchfiles USING (file_id)
