WITH counted AS (
    SELECT DISTINCT det_id, matchid, mjd, mag::DOUBLE AS mag, received_at
    FROM assign_match_ids
    JOIN (SELECT DISTINCT det_id, received_at FROM sourcedata) USING (det_id)
    WHERE catflags = 0 AND mag IS NOT NULL AND magerr > 0
)
SELECT det_id, matchid, mjd, mag,
    avg(mag) OVER history AS baseline, count(*) OVER history AS n_history
FROM counted
WINDOW history AS (
    PARTITION BY matchid ORDER BY epoch_us(received_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY n_history >= 5 AND baseline - mag > 0.75
