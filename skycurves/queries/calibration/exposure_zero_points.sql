WITH centred AS (
    SELECT *, median(residual) OVER (PARTITION BY expid, filterid) AS middle FROM catalog_residuals
)
SELECT expid, filterid, count(*) AS n_stars, median(residual) AS zero_point,
    median(abs(residual - middle)) AS scatter
FROM centred
GROUP BY expid, filterid
HAVING count(*) >= 3
