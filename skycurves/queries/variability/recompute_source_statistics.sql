WITH seen AS (
    SELECT matchid, audience, 1 / pow(magerr::DOUBLE, 2) AS weight,
        CASE WHEN catflags = 0 AND magerr > 0 THEN mag::DOUBLE END AS good
    FROM (SELECT DISTINCT * REPLACE (nullif(magerr, 0) AS magerr) FROM assign_match_ids)
    JOIN (VALUES ('all', NULL), ('public', 1), ('collaboration', 2)) audiences (audience, allowed)
        ON allowed IS NULL OR allowed = programid
)
SELECT matchid, audience, count(*) AS nobs, count(good) AS ngoodobs,
    avg(good) AS mean_mag, min(good) AS min_mag, max(good) AS max_mag, median(good) AS median_mag,
    sum(good * weight) / sum(weight) FILTER (good IS NOT NULL) AS weighted_mag,
    stddev_samp(good) AS mag_stddev
FROM seen
GROUP BY matchid, audience
