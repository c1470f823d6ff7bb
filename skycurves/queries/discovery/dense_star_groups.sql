WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT a.objid AS id1, b.objid AS id2
    FROM valid_objects a
    JOIN valid_objects b ON a.dec BETWEEN b.dec - 0.005 AND b.dec + 0.005 AND separation(a, b) < 5
),
cores AS (SELECT id1 AS id FROM pairs GROUP BY id1 HAVING count(*) - 1 >= 4),
links AS MATERIALIZED (
    SELECT * FROM pairs WHERE id1 IN (SELECT id FROM cores) AND id2 IN (SELECT id FROM cores)
),
reached (origin, id) AS (
    SELECT id1, id1 FROM links GROUP BY id1 HAVING min(id2) = id1
    UNION
    SELECT origin, id2 FROM reached JOIN links ON id1 = id
),
labelled AS (SELECT id, min(origin) AS label FROM reached GROUP BY id)
SELECT id1 AS objid, count(*) - 1 AS n_neighbours,
    CASE WHEN n_neighbours >= 4 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'field' END
        AS member_type,
    min(label) AS group_id
FROM pairs
LEFT JOIN labelled ON id = id2
GROUP BY id1
