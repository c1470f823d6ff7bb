SELECT star_id, matchid, filterid, nrec, separation(t, s) AS sep_arcsec,
    row_number() OVER (PARTITION BY star_id ORDER BY sep_arcsec, matchid)::INT AS sep_rank
FROM valid_stars t
JOIN source_positions s ON t.dec BETWEEN s.dec - 0.005 AND s.dec + 0.005 AND separation(t, s) < 10
