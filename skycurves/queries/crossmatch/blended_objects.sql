WITH chosen AS (SELECT *, count(*) OVER (PARTITION BY objid) AS n FROM best_match_per_exposure)
SELECT a.objid AS objid_a, b.objid AS objid_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS overlap
FROM chosen a
JOIN chosen b USING (origin, det_id)
WHERE a.objid < b.objid
GROUP BY a.objid, b.objid, a.n, b.n
