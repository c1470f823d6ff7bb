SELECT matchid, filterid, floor(median_mag)::BIGINT AS mag_bin,
    count(*) OVER (PARTITION BY filterid, mag_bin) AS n_peers,
    row_number() OVER (PARTITION BY filterid, mag_bin ORDER BY reduced_chi2 DESC, matchid)::INT
        AS chi2_rank,
    reduced_chi2, matchid IN (SELECT matchid FROM known_variable_sources) AS already_known
FROM variability_indices
WHERE n >= 10
QUALIFY chi2_rank <= ceil(n_peers / 20)
