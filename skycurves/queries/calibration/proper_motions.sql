WITH points AS (
    SELECT *, (mjd - 58000) / 365.25e0 AS t FROM best_match_per_exposure WHERE mjd IS NOT NULL
),
fits AS (
    SELECT objid, count(*) AS n_points, max(mjd) - min(mjd) AS span_days,
        regr_slope(east_arcsec, t) AS pm_east, regr_intercept(east_arcsec, t) AS east_at_0,
        regr_slope(north_arcsec, t) AS pm_north, regr_intercept(north_arcsec, t) AS north_at_0
    FROM points
    GROUP BY objid
    HAVING n_points >= 8 AND span_days >= 300
)
SELECT objid, n_points, span_days, pm_east, pm_north,
    sqrt(avg(pow(east_arcsec - east_at_0 - pm_east * t, 2)
        + pow(north_arcsec - north_at_0 - pm_north * t, 2))) AS rms_arcsec
FROM points
JOIN fits USING (objid)
GROUP BY objid, n_points, span_days, pm_east, pm_north
