SELECT DISTINCT origin, det_id, expid, filterid, ra, dec,
    CASE filterid WHEN 1 THEN mjd_g WHEN 2 THEN mjd_r WHEN 3 THEN mjd_i END AS mjd
FROM united_detections
