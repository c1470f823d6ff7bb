WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.matchid AS id1, b.matchid AS id2
    FROM source_positions a
    JOIN source_positions b ON a.dec BETWEEN b.dec - 0.001 AND b.dec + 0.001
    WHERE pow(a.ra - b.ra, 2) + pow(a.dec - b.dec, 2) < pow(1.5e0 / 3600, 2)
),
reached (origin, id) AS (
    SELECT id1, id1 FROM links GROUP BY id1 HAVING min(id2) = id1
    UNION
    SELECT origin, id2 FROM reached JOIN links ON id1 = id
),
labelled AS (SELECT id AS matchid, min(origin) AS family_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY family_id) AS n_members FROM labelled
