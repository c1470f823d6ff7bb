SELECT floor(mjd)::BIGINT AS night, fieldid, filterid, count(*) AS n_rows,
    count(*) FILTER (catflags <> 0) AS n_flagged,
    count(*) FILTER (epoch_us(received_at) / 86400e6 + 40587 - mjd > 1) AS n_late,
    avg(mag::DOUBLE) FILTER (isfinite(mag)) AS mean_mag,
    max(mag::DOUBLE) FILTER (isfinite(mag)) AS faintest_mag
FROM screened_detections
WHERE source_table = 'sourcedata' AND reason IS NULL
GROUP BY night, fieldid, filterid
