WITH times AS (
    SELECT family_id, mjd, mjd - lag(mjd) OVER (PARTITION BY family_id ORDER BY mjd) AS step
    FROM clean_detections
    JOIN global_families USING (matchid)
    GROUP BY family_id, mjd
),
seasons AS (
    SELECT *, 1 + count(*) FILTER (step > 60) OVER (PARTITION BY family_id ORDER BY mjd) AS season
    FROM times
)
SELECT family_id, season::INT AS season_no, min(mjd) AS start_mjd, max(mjd) AS end_mjd,
    count(*) AS n_epochs, count(DISTINCT floor(mjd)) AS n_nights,
    max(step) FILTER (step <= 60) AS longest_gap
FROM seasons
GROUP BY family_id, season
