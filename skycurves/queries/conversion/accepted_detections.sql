SELECT source_table = 'transientdata' AS is_transient, det_id, file_id,
    printf('%d%04d%02d%d%06d', (source_table = 'sourcedata')::INT, fieldid, channel, filterid,
        raw.matchid)::BIGINT AS matchid,
    raw.matchid AS localmatchid, fieldid, rcid, filterid,
    ['g', 'r', 'i'][filterid] AS filter_name, expid, mjd, programid, ra, dec,
    CASE WHEN isfinite(xpos) THEN xpos END AS xpos,
    CASE WHEN isfinite(ypos) THEN ypos END AS ypos,
    CASE WHEN isfinite(mag) THEN mag END AS mag,
    CASE WHEN isfinite(magerr) THEN magerr END AS magerr,
    CASE WHEN isfinite(psfmag) THEN psfmag END AS psfmag,
    CASE WHEN isfinite(psfmagerr) THEN psfmagerr END AS psfmagerr,
    CASE WHEN isfinite(psfflux) THEN psfflux END AS psfflux,
    CASE WHEN isfinite(psffluxerr) THEN psffluxerr END AS psffluxerr,
    CASE WHEN isfinite(chi) THEN chi END AS chi,
    CASE WHEN isfinite(sharp) THEN sharp END AS sharp,
    catflags
FROM screened_detections raw
WHERE reason IS NULL
