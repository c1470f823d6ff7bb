SELECT origin, det_id, objid, expid, filterid, mjd, separation(d, o) AS sep_arcsec,
    3600 * ((d.ra - o.ra + 540) % 360 - 180) * cos(radians(o.dec)) AS east_arcsec,
    3600 * (d.dec - o.dec) AS north_arcsec
FROM placed_detections d
JOIN valid_objects o ON d.dec BETWEEN o.dec - 0.005 AND o.dec + 0.005 AND separation(d, o) < 2
