SELECT 'current' AS origin, * EXCLUDE (out_path, psfmag, psfmagerr) FROM convert_matchfiles
UNION ALL BY NAME
SELECT 'release' AS origin,
    * EXCLUDE (psfmag, psfmagerr, relphotflags, sid, snr, x, y, z, zone, dup)
    REPLACE (
        CASE WHEN isfinite(mjd_g) THEN mjd_g END AS mjd_g,
        CASE WHEN isfinite(mag_g) THEN mag_g END AS mag_g,
        CASE WHEN isfinite(magerr_g) THEN magerr_g END AS magerr_g,
        CASE WHEN isfinite(psfflux_g) THEN psfflux_g END AS psfflux_g,
        CASE WHEN isfinite(psffluxerr_g) THEN psffluxerr_g END AS psffluxerr_g,
        CASE WHEN isfinite(xpos_g) THEN xpos_g END AS xpos_g,
        CASE WHEN isfinite(ypos_g) THEN ypos_g END AS ypos_g,
        CASE WHEN isfinite(chi_g) THEN chi_g END AS chi_g,
        CASE WHEN isfinite(sharp_g) THEN sharp_g END AS sharp_g,
        CASE WHEN isfinite(mjd_r) THEN mjd_r END AS mjd_r,
        CASE WHEN isfinite(mag_r) THEN mag_r END AS mag_r,
        CASE WHEN isfinite(magerr_r) THEN magerr_r END AS magerr_r,
        CASE WHEN isfinite(psfflux_r) THEN psfflux_r END AS psfflux_r,
        CASE WHEN isfinite(psffluxerr_r) THEN psffluxerr_r END AS psffluxerr_r,
        CASE WHEN isfinite(xpos_r) THEN xpos_r END AS xpos_r,
        CASE WHEN isfinite(ypos_r) THEN ypos_r END AS ypos_r,
        CASE WHEN isfinite(chi_r) THEN chi_r END AS chi_r,
        CASE WHEN isfinite(sharp_r) THEN sharp_r END AS sharp_r,
        CASE WHEN isfinite(mjd_i) THEN mjd_i END AS mjd_i,
        CASE WHEN isfinite(mag_i) THEN mag_i END AS mag_i,
        CASE WHEN isfinite(magerr_i) THEN magerr_i END AS magerr_i,
        CASE WHEN isfinite(psfflux_i) THEN psfflux_i END AS psfflux_i,
        CASE WHEN isfinite(psffluxerr_i) THEN psffluxerr_i END AS psffluxerr_i,
        CASE WHEN isfinite(xpos_i) THEN xpos_i END AS xpos_i,
        CASE WHEN isfinite(ypos_i) THEN ypos_i END AS ypos_i,
        CASE WHEN isfinite(chi_i) THEN chi_i END AS chi_i,
        CASE WHEN isfinite(sharp_i) THEN sharp_i END AS sharp_i
    )
FROM release_detections
WHERE dup = 0 AND isfinite(ra + dec) AND ra >= 0 AND ra < 360 AND abs(dec) <= 90
