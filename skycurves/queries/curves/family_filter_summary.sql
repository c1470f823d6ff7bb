WITH entries AS (
    SELECT matchid, nobs_avail, unnest(combined_matchids) AS source,
        unnest(filterid) AS filterid, unnest(mag)::DOUBLE AS mag
    FROM join_light_curves
)
SELECT matchid, nobs_avail, count(DISTINCT source) AS n_sources,
    count(*) FILTER (filterid = 1) AS nobs_g,
    count(*) FILTER (filterid = 2) AS nobs_r,
    count(*) FILTER (filterid = 3) AS nobs_i,
    avg(mag) FILTER (filterid = 1) AS mean_mag_g,
    avg(mag) FILTER (filterid = 2) AS mean_mag_r,
    avg(mag) FILTER (filterid = 3) AS mean_mag_i,
    mean_mag_g - mean_mag_r AS color_gr
FROM entries
GROUP BY matchid, nobs_avail
