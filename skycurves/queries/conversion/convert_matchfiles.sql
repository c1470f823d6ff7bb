SELECT replace(file_path, '.pytable', '_data.parquet') AS out_path,
    det_id, matchid, localmatchid, ra, dec, filterid, expid, psfmag, psfmagerr,
    CASE WHEN filterid = 1 THEN mjd END AS mjd_g,
    CASE WHEN filterid = 1 THEN mag END AS mag_g,
    CASE WHEN filterid = 1 THEN magerr END AS magerr_g,
    CASE WHEN filterid = 1 THEN psfflux END AS psfflux_g,
    CASE WHEN filterid = 1 THEN psffluxerr END AS psffluxerr_g,
    CASE WHEN filterid = 1 THEN catflags END AS catflags_g,
    CASE WHEN filterid = 1 THEN expid END AS expid_g,
    CASE WHEN filterid = 1 THEN xpos END AS xpos_g,
    CASE WHEN filterid = 1 THEN ypos END AS ypos_g,
    CASE WHEN filterid = 1 THEN chi END AS chi_g,
    CASE WHEN filterid = 1 THEN sharp END AS sharp_g,
    CASE WHEN filterid = 1 THEN programid END AS programid_g,
    CASE WHEN filterid = 1 THEN rcid END AS rcid_g,
    CASE WHEN filterid = 1 THEN fieldid END AS fieldid_g,
    CASE WHEN filterid = 2 THEN mjd END AS mjd_r,
    CASE WHEN filterid = 2 THEN mag END AS mag_r,
    CASE WHEN filterid = 2 THEN magerr END AS magerr_r,
    CASE WHEN filterid = 2 THEN psfflux END AS psfflux_r,
    CASE WHEN filterid = 2 THEN psffluxerr END AS psffluxerr_r,
    CASE WHEN filterid = 2 THEN catflags END AS catflags_r,
    CASE WHEN filterid = 2 THEN expid END AS expid_r,
    CASE WHEN filterid = 2 THEN xpos END AS xpos_r,
    CASE WHEN filterid = 2 THEN ypos END AS ypos_r,
    CASE WHEN filterid = 2 THEN chi END AS chi_r,
    CASE WHEN filterid = 2 THEN sharp END AS sharp_r,
    CASE WHEN filterid = 2 THEN programid END AS programid_r,
    CASE WHEN filterid = 2 THEN rcid END AS rcid_r,
    CASE WHEN filterid = 2 THEN fieldid END AS fieldid_r,
    CASE WHEN filterid = 3 THEN mjd END AS mjd_i,
    CASE WHEN filterid = 3 THEN mag END AS mag_i,
    CASE WHEN filterid = 3 THEN magerr END AS magerr_i,
    CASE WHEN filterid = 3 THEN psfflux END AS psfflux_i,
    CASE WHEN filterid = 3 THEN psffluxerr END AS psffluxerr_i,
    CASE WHEN filterid = 3 THEN catflags END AS catflags_i,
    CASE WHEN filterid = 3 THEN expid END AS expid_i,
    CASE WHEN filterid = 3 THEN xpos END AS xpos_i,
    CASE WHEN filterid = 3 THEN ypos END AS ypos_i,
    CASE WHEN filterid = 3 THEN chi END AS chi_i,
    CASE WHEN filterid = 3 THEN sharp END AS sharp_i,
    CASE WHEN filterid = 3 THEN programid END AS programid_i,
    CASE WHEN filterid = 3 THEN rcid END AS rcid_i,
    CASE WHEN filterid = 3 THEN fieldid END AS fieldid_i
FROM assign_match_ids
JOIN (SELECT file_id, file_path FROM matchfiles) USING (file_id)
