SELECT matchid, count(*) AS nobs, avg(ra) AS ra, avg(dec) AS dec,
    list(det_id ORDER BY d.mjd, det_id) AS det_ids,
    list(d.mjd ORDER BY d.mjd, det_id) AS mjd,
    list(d.mag ORDER BY d.mjd, det_id) AS mag,
    list(d.magerr ORDER BY d.mjd, det_id) AS magerr,
    list(d.catflags ORDER BY d.mjd, det_id) AS catflags
FROM (SELECT DISTINCT * FROM assign_match_ids) d
GROUP BY matchid
