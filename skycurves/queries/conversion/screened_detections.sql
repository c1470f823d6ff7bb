WITH raw AS (
    SELECT 'sourcedata' AS source_table, * FROM sourcedata
    UNION ALL
    SELECT 'transientdata', * FROM transientdata
)
SELECT raw.*, fieldid, rcid, filterid, 4 * (ccdid - 1) + quadrantid - 1 AS channel,
    CASE
        WHEN header.file_id IS NULL THEN 'unknown_file'
        WHEN (fieldid BETWEEN 0 AND 9999 AND ccdid BETWEEN 1 AND 16
            AND quadrantid BETWEEN 1 AND 4 AND filterid BETWEEN 1 AND 3) IS NOT TRUE
            THEN 'bad_header'
        WHEN matchid NOT BETWEEN 0 AND 999999 THEN 'bad_local_id'
        WHEN (isfinite(ra + dec) AND ra >= 0 AND ra < 360 AND abs(dec) <= 90) IS NOT TRUE THEN 'bad_position'
    END AS reason
FROM raw
LEFT JOIN matchfiles header ON header.file_id = raw.file_id
