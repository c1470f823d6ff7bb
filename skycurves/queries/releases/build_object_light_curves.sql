WITH objects AS (SELECT *, floor((dec + 90) / (60e0 / 3600))::BIGINT AS zone FROM valid_objects)
SELECT objid, zone, 3700 + 150 * floor((zone - 3700) / 150)::BIGINT AS band_start,
    avg(d.ra) AS ra, avg(d.dec) AS dec,
    stddev_samp(d.ra) AS ra_stddev, stddev_samp(d.dec) AS dec_stddev,
    avg(d.mag_g::DOUBLE) FILTER (d.filterid = 1) AS mean_mag_g,
    avg(d.mag_r::DOUBLE) FILTER (d.filterid = 2) AS mean_mag_r,
    avg(d.mag_i::DOUBLE) FILTER (d.filterid = 3) AS mean_mag_i,
    gmeanpsfmag, rmeanpsfmag, imeanpsfmag,
    list(d.ra ORDER BY d.expid) AS ra_detections, list(d.dec ORDER BY d.expid) AS dec_detections,
    coalesce(list(mjd_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS mjd_g,
    coalesce(list(mag_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS mag_g,
    coalesce(list(magerr_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS magerr_g,
    coalesce(list(psfflux_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS psfflux_g,
    coalesce(list(psffluxerr_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS psffluxerr_g,
    coalesce(list(catflags_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS catflags_g,
    coalesce(list(expid_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS expid_g,
    coalesce(list(rcid_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS rcid_g,
    coalesce(list(fieldid_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS fieldid_g,
    coalesce(list(xpos_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS xpos_g,
    coalesce(list(ypos_g ORDER BY d.expid) FILTER (d.filterid = 1), []) AS ypos_g,
    count(*) FILTER (d.filterid = 1) AS nobs_g,
    coalesce(list(mjd_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS mjd_r,
    coalesce(list(mag_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS mag_r,
    coalesce(list(magerr_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS magerr_r,
    coalesce(list(psfflux_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS psfflux_r,
    coalesce(list(psffluxerr_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS psffluxerr_r,
    coalesce(list(catflags_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS catflags_r,
    coalesce(list(expid_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS expid_r,
    coalesce(list(rcid_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS rcid_r,
    coalesce(list(fieldid_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS fieldid_r,
    coalesce(list(xpos_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS xpos_r,
    coalesce(list(ypos_r ORDER BY d.expid) FILTER (d.filterid = 2), []) AS ypos_r,
    count(*) FILTER (d.filterid = 2) AS nobs_r,
    coalesce(list(mjd_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS mjd_i,
    coalesce(list(mag_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS mag_i,
    coalesce(list(magerr_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS magerr_i,
    coalesce(list(psfflux_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS psfflux_i,
    coalesce(list(psffluxerr_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS psffluxerr_i,
    coalesce(list(catflags_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS catflags_i,
    coalesce(list(expid_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS expid_i,
    coalesce(list(rcid_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS rcid_i,
    coalesce(list(fieldid_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS fieldid_i,
    coalesce(list(xpos_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS xpos_i,
    coalesce(list(ypos_i ORDER BY d.expid) FILTER (d.filterid = 3), []) AS ypos_i,
    count(*) FILTER (d.filterid = 3) AS nobs_i
FROM best_match_per_exposure
JOIN (SELECT DISTINCT * FROM united_detections) d USING (origin, det_id)
JOIN objects USING (objid)
GROUP BY objid, zone, gmeanpsfmag, rmeanpsfmag, imeanpsfmag
