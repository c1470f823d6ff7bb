WITH observed AS (SELECT objid, count(*) AS n FROM best_match_per_exposure GROUP BY objid)
SELECT if(isfinite(rmeanpsfmag) AND rmeanpsfmag BETWEEN 0 AND 40, floor(2 * rmeanpsfmag), -1)::INT
        AS mag_bin,
    count(*) AS n_objects, count(n) AS n_detected, count(*) FILTER (n >= 10) AS n_well_observed,
    n_detected / n_objects AS completeness
FROM valid_objects
LEFT JOIN observed USING (objid)
WHERE floor((dec + 90) / (60e0 / 3600)) * 1000 + floor(ra) IN (
    SELECT zone * 1000 + floor(ra) FROM build_detection_table WHERE dup = 0
)
GROUP BY mag_bin
