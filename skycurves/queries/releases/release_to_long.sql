SELECT DISTINCT det_id, matchid, expid, filterid, ra, dec,
    [mjd_g, mjd_r, mjd_i][filterid] AS mjd,
    [mag_g, mag_r, mag_i][filterid] AS mag,
    [magerr_g, magerr_r, magerr_i][filterid] AS magerr,
    psfmag, psfmagerr,
    [psfflux_g, psfflux_r, psfflux_i][filterid] AS psfflux,
    [psffluxerr_g, psffluxerr_r, psffluxerr_i][filterid] AS psffluxerr,
    [xpos_g, xpos_r, xpos_i][filterid] AS xpos,
    [ypos_g, ypos_r, ypos_i][filterid] AS ypos,
    [chi_g, chi_r, chi_i][filterid] AS chi,
    [sharp_g, sharp_r, sharp_i][filterid] AS sharp,
    [catflags_g, catflags_r, catflags_i][filterid] AS catflags,
    [programid_g, programid_r, programid_i][filterid] AS programid,
    [rcid_g, rcid_r, rcid_i][filterid] AS rcid,
    [fieldid_g, fieldid_r, fieldid_i][filterid] AS fieldid
FROM release_detections
WHERE dup = 0 AND filterid IN (1, 2, 3)
