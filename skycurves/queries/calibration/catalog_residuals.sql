SELECT clean.expid, clean.filterid, gmeanpsfmag, rmeanpsfmag,
    [gmeanpsfmag, rmeanpsfmag, imeanpsfmag][clean.filterid] AS catalogued,
    mag - catalogued AS residual
FROM clean_detections clean
JOIN catalog_match_nearest USING (det_id)
JOIN valid_objects USING (objid)
WHERE origin = 'current' AND catalogued BETWEEN 13 AND 20
