SELECT *
FROM catalog_match_all
QUALIFY row_number() OVER (PARTITION BY objid, expid ORDER BY sep_arcsec, origin, det_id) = 1
