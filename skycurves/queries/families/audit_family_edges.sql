WITH claims AS (
    SELECT id2 AS matchid, list(id1 ORDER BY id1) AS found
    FROM crossmatch_resolved_pairs
    GROUP BY id2
)
SELECT matchid, family_id, coalesce(found, []) AS primaries,
    CASE WHEN len(primaries) = 0 THEN 'lost' WHEN len(primaries) > 1 THEN 'doubled'
        WHEN primaries[1] = family_id THEN 'ok' ELSE 'split' END AS verdict,
    nrec * (len(primaries) - 1) AS extra_rows
FROM source_positions
JOIN global_families USING (matchid)
LEFT JOIN claims USING (matchid)
