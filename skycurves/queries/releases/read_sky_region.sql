SELECT origin, det_id, matchid, zone, ra, dec, filterid, expid, mag_g, mag_r, mag_i
FROM build_detection_table
WHERE dup = 0 AND zone >= 5350 AND zone < 5500 AND (ra >= 359.5 OR ra < 0.5)
