WITH points AS (
    SELECT *, median(mag) OVER (PARTITION BY matchid) AS baseline,
        baseline - mag > greatest(0.5e0, 5 * magerr) AS bright,
        mjd - lag(mjd) OVER (PARTITION BY matchid ORDER BY mjd, expid) AS step
    FROM clean_detections
    QUALIFY count(*) OVER (PARTITION BY matchid) >= 10
),
runs AS (
    SELECT *, count(*) FILTER (NOT bright OR step > 30)
        OVER (PARTITION BY matchid ORDER BY mjd, expid) AS run
    FROM points
)
SELECT matchid, row_number() OVER (PARTITION BY matchid ORDER BY run)::INT AS episode_no,
    min(mjd) AS start_mjd, max(mjd) AS end_mjd, count(*) AS n_points, min(mag) AS peak_mag, baseline
FROM runs
WHERE bright
GROUP BY matchid, run, baseline
HAVING count(*) >= 2
