WITH delivery AS (
    SELECT DISTINCT 'current' AS origin, det_id
    FROM sourcedata
    WHERE received_at >= TIMESTAMP '2019-10-01'
),
known AS (SELECT objid FROM catalog_match_all ANTI JOIN delivery USING (origin, det_id)),
touched AS (SELECT objid FROM best_match_per_exposure JOIN delivery USING (origin, det_id))
SELECT objid,
    CASE WHEN objid NOT IN (SELECT objid FROM known) THEN 'inserted'
        WHEN objid IN (SELECT objid FROM touched) THEN 'updated' ELSE 'unchanged' END AS outcome,
    ra, dec, nobs_g, nobs_r, nobs_i, expid_g, expid_r, expid_i, mag_g, mag_r, mag_i
FROM build_object_light_curves
