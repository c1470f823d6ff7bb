SELECT origin, det_id, objid, d.expid, d.filterid, d.mjd, sep_arcsec, east_arcsec, north_arcsec
FROM placed_detections d
LEFT JOIN catalog_match_all USING (origin, det_id)
QUALIFY row_number() OVER (PARTITION BY origin, det_id ORDER BY sep_arcsec, objid) = 1
