WITH binned AS (
    SELECT matchid, floor(mjd)::BIGINT AS night, count(*) AS n, avg(mjd) AS mean_mjd,
        sum(mag / pow(magerr, 2)) / sum(1 / pow(magerr, 2)) AS mean_mag,
        1 / sqrt(sum(1 / pow(magerr, 2))) AS mean_error
    FROM clean_detections
    GROUP BY matchid, night
)
SELECT matchid, list(night ORDER BY night) AS nights, list(n ORDER BY night) AS n_points,
    list(mean_mjd ORDER BY night) AS mjd, list(mean_mag ORDER BY night) AS mag,
    list(mean_error ORDER BY night) AS magerr
FROM binned
GROUP BY matchid
