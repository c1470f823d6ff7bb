WITH numbered AS (
    SELECT *, ((row_number() OVER (PARTITION BY id1 ORDER BY mjd, det_id) - 1) // 256)::INT
        AS segment
    FROM assign_match_ids
    JOIN crossmatch_resolved_pairs ON id2 = matchid
)
SELECT id1 AS matchid, segment, avg(d.ra) AS ra, avg(d.dec) AS dec, count(*) AS nobs_avail,
    list(d.matchid ORDER BY d.mjd, det_id) AS combined_matchids,
    list(d.mjd ORDER BY d.mjd, det_id) AS mjd,
    list(d.programid ORDER BY d.mjd, det_id) AS programid,
    list(d.filterid ORDER BY d.mjd, det_id) AS filterid,
    list(d.mag ORDER BY d.mjd, det_id) AS mag,
    list(d.magerr ORDER BY d.mjd, det_id) AS magerr,
    list(d.psfmag ORDER BY d.mjd, det_id) AS psfmag,
    list(d.psfmagerr ORDER BY d.mjd, det_id) AS psfmagerr,
    list(d.psfflux ORDER BY d.mjd, det_id) AS psfflux,
    list(d.psffluxerr ORDER BY d.mjd, det_id) AS psffluxerr,
    list(d.chi ORDER BY d.mjd, det_id) AS chi,
    list(d.catflags ORDER BY d.mjd, det_id) AS catflags,
    list(d.sharp ORDER BY d.mjd, det_id) AS sharp,
    list(d.xpos ORDER BY d.mjd, det_id) AS xpos,
    list(d.ypos ORDER BY d.mjd, det_id) AS ypos
FROM numbered d
GROUP BY id1, segment
