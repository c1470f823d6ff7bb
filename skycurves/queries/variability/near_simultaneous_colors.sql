SELECT objid, g.point_index AS index_g, r.point_index AS index_r, g.mjd AS mjd_g, r.mjd AS mjd_r,
    g.mag - r.mag AS color_gr, sqrt(pow(g.magerr, 2) + pow(r.magerr, 2)) AS color_err
FROM explode_good_points g
JOIN explode_good_points r USING (objid)
WHERE g.filterid = 1 AND r.filterid = 2 AND abs(g.mjd - r.mjd) <= 0.25
QUALIFY row_number() OVER (
    PARTITION BY objid, g.point_index ORDER BY abs(g.mjd - r.mjd), r.mjd, r.point_index
) = 1
