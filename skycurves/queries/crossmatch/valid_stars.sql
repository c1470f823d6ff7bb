SELECT * FROM variable_stars WHERE isfinite(ra + dec) AND ra >= 0 AND ra < 360 AND abs(dec) <= 90
