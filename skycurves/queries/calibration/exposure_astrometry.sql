SELECT expid, count(*) AS n_matches,
    median(east_arcsec) AS east_median, median(north_arcsec) AS north_median,
    sqrt(avg(pow(sep_arcsec, 2))) AS rms_arcsec,
    n_matches >= 3 AND sqrt(pow(east_median, 2) + pow(north_median, 2)) > 0.25 AS shifted
FROM catalog_match_nearest
WHERE origin = 'current' AND objid IS NOT NULL
GROUP BY expid
