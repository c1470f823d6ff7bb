SELECT DISTINCT matchid
FROM source_positions s
JOIN valid_stars t ON s.dec BETWEEN t.dec - 0.005 AND t.dec + 0.005 AND separation(s, t) < 2
