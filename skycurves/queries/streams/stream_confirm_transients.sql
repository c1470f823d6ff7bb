WITH counted AS (
    SELECT DISTINCT det_id, ra, dec, mjd
    FROM accepted_detections
    WHERE is_transient AND catflags = 0
),
catalogued AS (
    SELECT det_id
    FROM counted d
    JOIN valid_objects o ON d.dec BETWEEN o.dec - 0.005 AND o.dec + 0.005 AND separation(d, o) < 2
)
SELECT d.det_id, d.ra, d.dec, d.mjd, count(*) AS n_precursors, min(p.mjd) AS first_mjd
FROM counted d
JOIN counted p ON d.dec BETWEEN p.dec - 0.005 AND p.dec + 0.005 AND separation(d, p) < 1.5
WHERE d.mjd - p.mjd BETWEEN 0.02e0 AND 5 AND d.det_id NOT IN (SELECT det_id FROM catalogued)
GROUP BY d.det_id, d.ra, d.dec, d.mjd
