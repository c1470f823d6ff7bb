SELECT file_id,
    CASE
        WHEN file_path IS NULL THEN 'missing'
        WHEN (fieldid BETWEEN 0 AND 9999 AND ccdid BETWEEN 1 AND 16
            AND quadrantid BETWEEN 1 AND 4 AND filterid BETWEEN 1 AND 3) IS NOT TRUE THEN 'unusable'
        WHEN rcid = 4 * (ccdid - 1) + quadrantid - 1 THEN 'ok'
        ELSE 'channel_mismatch'
    END AS header_status,
    count(det_id) AS n_rows, count(DISTINCT det_id) AS n_detections,
    count(DISTINCT matchid) AS n_sources, count(DISTINCT expid) AS n_exposures,
    min(mjd) AS first_mjd, max(mjd) AS last_mjd
FROM matchfiles
FULL JOIN sourcedata USING (file_id)
GROUP BY ALL
