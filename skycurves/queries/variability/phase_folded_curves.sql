WITH points AS (
    SELECT star_id, filterid, mag, magerr, (mjd - epoch_mjd) / period_days AS cycles
    FROM match_variable_stars
    JOIN variable_stars USING (star_id)
    JOIN explode_good_points USING (objid)
    WHERE isfinite(period_days) AND period_days >= 0.01e0 AND isfinite(epoch_mjd)
)
SELECT star_id, filterid, least(floor(20 * (cycles - floor(cycles))), 19)::INT AS phase_bin,
    count(*) AS n_points, sum(mag / pow(magerr, 2)) / sum(1 / pow(magerr, 2)) AS weighted_mag
FROM points
GROUP BY star_id, filterid, phase_bin
