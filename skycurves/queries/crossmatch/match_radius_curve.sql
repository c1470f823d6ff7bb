WITH sources AS (SELECT matchid, ra, dec FROM source_positions WHERE dec <= 89.9e0),
probes AS (
    SELECT *, false AS shifted FROM sources
    UNION ALL
    SELECT matchid, ra, dec + 1e0 / 60, true FROM sources
),
steps AS (SELECT range::INT AS radius_step FROM range(1, 21)),
pairs AS MATERIALIZED (
    SELECT matchid, shifted, separation(p, o) AS sep_arcsec
    FROM probes p
    JOIN valid_objects o ON p.dec BETWEEN o.dec - 0.005 AND o.dec + 0.005 AND separation(p, o) < 5
),
found AS (
    SELECT radius_step, matchid, shifted, count(*) AS n
    FROM pairs
    JOIN steps ON sep_arcsec < radius_step / 4
    GROUP BY ALL
)
SELECT radius_step, radius_step / 4 AS radius_arcsec, (SELECT count(*) FROM sources) AS n_sources,
    count(*) FILTER (NOT shifted) AS n_matched,
    count(*) FILTER (NOT shifted AND n >= 2) AS n_ambiguous,
    count(*) FILTER (shifted) AS n_chance
FROM steps
LEFT JOIN found USING (radius_step)
GROUP BY radius_step
