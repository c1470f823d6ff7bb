SELECT matchid, expid, det_id, file_id, fieldid, filterid, programid, mjd, ra, dec,
    mag::DOUBLE AS mag, magerr::DOUBLE AS magerr, psfmag::DOUBLE AS psfmag
FROM assign_match_ids
WHERE catflags = 0 AND mag IS NOT NULL AND magerr > 0
QUALIFY row_number() OVER (PARTITION BY matchid, expid ORDER BY magerr, det_id) = 1
