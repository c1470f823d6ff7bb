WITH screened AS (
    SELECT file_id, count(*) AS n_raw, count(reason) AS n_rejected,
        count(*) FILTER (reason IS NULL) AS n_converted
    FROM screened_detections
    GROUP BY file_id
),
entries AS (SELECT unnest(combined_matchids) AS matchid FROM ingest_end_to_end WHERE dup = 0),
joined AS (
    SELECT file_id, count(*) AS n FROM entries JOIN mean_positions USING (matchid) GROUP BY file_id
)
SELECT screened.*, coalesce(n, 0) AS n_in_curves, n_in_curves = n_converted AS balanced
FROM screened
LEFT JOIN joined USING (file_id)
