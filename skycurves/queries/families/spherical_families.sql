WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.matchid AS id1, b.matchid AS id2
    FROM spherical_source_positions a
    JOIN spherical_source_positions b
        ON a.dec BETWEEN b.dec - 0.005 AND b.dec + 0.005 AND separation(a, b) < 1.5
),
reached (origin, id) AS (
    SELECT id1, id1 FROM links GROUP BY id1 HAVING min(id2) = id1
    UNION
    SELECT origin, id2 FROM reached JOIN links ON id1 = id
),
labelled AS (SELECT id AS matchid, min(origin) AS family_id FROM reached GROUP BY id)
SELECT matchid, labelled.family_id, count(*) OVER same_family AS n_members,
    count(DISTINCT planar.family_id) OVER same_family AS n_planar_families
FROM labelled
JOIN global_families planar USING (matchid)
WINDOW same_family AS (PARTITION BY labelled.family_id)
