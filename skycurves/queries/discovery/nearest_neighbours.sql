SELECT a.objid,
    row_number() OVER (PARTITION BY a.objid ORDER BY separation(a, b), b.objid)::INT
        AS neighbour_rank,
    b.objid AS neighbour_id, separation(a, b) AS sep_arcsec
FROM valid_objects a
JOIN valid_objects b ON a.dec BETWEEN b.dec - 0.005 AND b.dec + 0.005 AND separation(a, b) < 15
WHERE a.objid <> b.objid
QUALIFY neighbour_rank <= 3
