WITH shares AS (
    SELECT family_id, fieldid, sum(nrec) AS n
    FROM global_families
    JOIN source_positions USING (matchid)
    GROUP BY ALL
)
SELECT a.fieldid AS field_a, b.fieldid AS field_b, count(*) AS n_families,
    sum(a.n)::BIGINT AS n_detections_a, sum(b.n)::BIGINT AS n_detections_b
FROM shares a
JOIN shares b ON a.family_id = b.family_id AND a.fieldid < b.fieldid
GROUP BY ALL
