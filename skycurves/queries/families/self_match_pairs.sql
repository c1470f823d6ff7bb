SELECT a.zone, a.subzone, a.matchid AS id1, a.ra AS ra1, a.dec AS dec1,
    b.matchid AS id2, b.ra AS ra2, b.dec AS dec2
FROM convert_positions_only a
JOIN convert_positions_only b ON a.subzone = b.subzone
WHERE pow(a.ra - b.ra, 2) + pow(a.dec - b.dec, 2) < pow(1.5e0 / 3600, 2)
