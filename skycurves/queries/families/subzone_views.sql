-- Each subzone's families, once among the sources alone and once with the transients.
WITH RECURSIVE points AS (
    SELECT *, unnest(list_distinct([true, is_transient])) AS with_transients FROM position_outputs
),
links AS (
    SELECT with_transients, subzone, a.matchid AS id1, b.matchid AS id2
    FROM points a
    JOIN points b USING (with_transients, subzone)
    WHERE pow(a.ra - b.ra, 2) + pow(a.dec - b.dec, 2) < pow(1.5e0 / 3600, 2)
),
reached (with_transients, subzone, origin, matchid) AS (
    SELECT with_transients, subzone, matchid, matchid FROM points
    UNION
    SELECT with_transients, subzone, origin, id2
    FROM reached
    JOIN links USING (with_transients, subzone)
    WHERE id1 = matchid AND origin < id2
),
labelled AS (
    SELECT with_transients, subzone, matchid, min(origin) AS primary_id FROM reached GROUP BY ALL
)
SELECT with_transients, subzone, primary_id, list(matchid ORDER BY matchid) AS members,
    count(*) AS n_members, avg(p.ra) AS ra, avg(p.dec) AS dec,
    floor((avg(p.dec) + 90) / (60e0 / 3600)) * 1000 + floor(avg(p.ra)) = subzone AS kept
FROM labelled
JOIN points p USING (with_transients, subzone, matchid)
GROUP BY with_transients, subzone, primary_id
