WITH places AS (
    SELECT matchid, unnest(range(1, nobs_avail + 1)) AS place, unnest(programid) AS programid,
        unnest(catflags) AS catflags, unnest(mag) AS mag
    FROM join_light_curves
),
masks AS (
    SELECT matchid, list(place ORDER BY place) AS kept
    FROM places
    WHERE programid = 1 AND catflags = 0 AND mag IS NOT NULL
    GROUP BY matchid
)
SELECT matchid, len(kept) AS nobs_avail, curve.nobs_avail - len(kept) AS n_removed,
    list_select(combined_matchids, kept) AS combined_matchids,
    list_select(mjd, kept) AS mjd,
    list_select(programid, kept) AS programid,
    list_select(filterid, kept) AS filterid,
    list_select(mag, kept) AS mag,
    list_select(magerr, kept) AS magerr,
    list_select(psfmag, kept) AS psfmag,
    list_select(psfmagerr, kept) AS psfmagerr,
    list_select(psfflux, kept) AS psfflux,
    list_select(psffluxerr, kept) AS psffluxerr,
    list_select(chi, kept) AS chi,
    list_select(catflags, kept) AS catflags,
    list_select(sharp, kept) AS sharp,
    list_select(xpos, kept) AS xpos,
    list_select(ypos, kept) AS ypos
FROM join_light_curves curve
JOIN masks USING (matchid)
