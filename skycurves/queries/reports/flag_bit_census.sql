WITH detections AS (
    SELECT DISTINCT det_id, channel, catflags
    FROM screened_detections
    WHERE source_table = 'sourcedata' AND reason IS NULL
),
bits AS (SELECT *, unnest(range(16))::INT AS flag_bit FROM detections)
SELECT channel, flag_bit, count(*) AS n_detections,
    count(*) FILTER (catflags & (1 << flag_bit) <> 0) AS n_set,
    count(*) FILTER (catflags = (1 << flag_bit)) AS n_only,
    n_set / n_detections AS share_set
FROM bits
GROUP BY channel, flag_bit
