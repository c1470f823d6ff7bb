WITH points AS (
    SELECT filterid, residual, gmeanpsfmag - rmeanpsfmag AS color
    FROM catalog_residuals
    WHERE abs(residual) < 0.3e0 AND gmeanpsfmag BETWEEN 0 AND 40 AND rmeanpsfmag BETWEEN 0 AND 40
        AND isfinite(color)
),
fits AS (
    SELECT filterid, regr_intercept(residual, color) AS intercept,
        regr_slope(residual, color) AS slope
    FROM points
    GROUP BY filterid
    HAVING count(DISTINCT color) >= 3
)
SELECT filterid, count(*) AS n_points, intercept, slope,
    sqrt(avg(pow(residual - intercept - slope * color, 2))) AS rms
FROM points
LEFT JOIN fits USING (filterid)
GROUP BY filterid, intercept, slope
