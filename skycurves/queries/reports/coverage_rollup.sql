SELECT (3 - bit_count(grouping(fieldid, filterid, programid)))::INT AS depth,
    fieldid, filterid, programid,
    count(*) AS n_detections, count(*) FILTER (catflags = 0) AS n_unflagged,
    count(DISTINCT matchid) AS n_sources, count(DISTINCT expid) AS n_exposures,
    count(DISTINCT floor(mjd)) AS n_nights, min(mjd) AS first_mjd, max(mjd) AS last_mjd
FROM (SELECT DISTINCT * FROM assign_match_ids)
GROUP BY ROLLUP (fieldid, filterid, programid)
