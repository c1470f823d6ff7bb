SELECT is_transient, matchid, file_id, fieldid, filterid,
    avg(ra) AS ra, avg(dec) AS dec, count(*) AS nrec
FROM accepted_detections
GROUP BY ALL
