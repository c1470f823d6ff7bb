SELECT band_start, printf('objects_zone%05d_%05d', band_start, band_start + 150) AS shard_name,
    if(band_start < 7000, 1, 2) AS built_in_run, count(*) AS n_objects,
    sum(nobs_g + nobs_r + nobs_i)::BIGINT AS n_obs
FROM build_object_light_curves
GROUP BY band_start
