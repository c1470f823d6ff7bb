SELECT DISTINCT * EXCLUDE (zone, dup)
FROM catalog_objects
WHERE dup = 0 AND isfinite(ra + dec) AND ra >= 0 AND ra < 360 AND abs(dec) <= 90
