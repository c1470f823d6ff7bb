WITH readings AS (
    SELECT DISTINCT origin, matchid, det_id, [ra, dec, mag_g, mag_r, mag_i] AS reading
    FROM united_detections
),
detections AS (
    SELECT matchid, det_id, list(origin ORDER BY origin) AS origins,
        count(DISTINCT reading) AS n_readings
    FROM readings
    GROUP BY ALL
)
SELECT matchid,
    CASE WHEN bool_and(origins = ['current']) THEN 'current'
        WHEN bool_and(origins = ['release']) THEN 'release' ELSE 'both' END AS presence,
    count(*) FILTER (origins = ['current']) AS n_only_current,
    count(*) FILTER (origins = ['release']) AS n_only_release,
    count(*) FILTER (len(origins) = 2 AND n_readings = 1) AS n_same,
    count(*) FILTER (n_readings = 2) AS n_changed
FROM detections
GROUP BY matchid
