WITH points AS (
    SELECT *, median(mag) OVER source AS middle, avg(mag) OVER source AS plain_mean,
        sum(mag / pow(magerr, 2)) OVER source / sum(1 / pow(magerr, 2)) OVER source AS mean,
        lag(mag) OVER (PARTITION BY matchid ORDER BY mjd, expid) AS previous
    FROM clean_detections
    WINDOW source AS (PARTITION BY matchid)
    QUALIFY count(*) OVER source >= 5
)
SELECT matchid, filterid, count(*) AS n, max(mean) AS weighted_mag,
    sum(pow((mag - mean) / magerr, 2)) / (count(*) - 1) AS reduced_chi2,
    median(mag) AS median_mag, median(abs(mag - middle)) AS mad, stddev_samp(mag) AS mag_stddev,
    max(mag) - min(mag) AS amplitude,
    CASE WHEN amplitude > 0
        THEN sum(pow(mag - previous, 2)) / sum(pow(mag - plain_mean, 2)) END AS eta
FROM points
GROUP BY matchid, filterid
