SELECT objid, expid, det_id, filterid, mjd, mag, separation(d, o) AS sep_arcsec
FROM assign_match_ids d
JOIN valid_objects o ON d.dec BETWEEN o.dec - 0.005 AND o.dec + 0.005 AND separation(d, o) < 2
QUALIFY row_number() OVER (PARTITION BY objid, expid ORDER BY sep_arcsec, det_id) = 1
