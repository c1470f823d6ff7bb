SELECT out_path, count(*) AS n_rows, count(DISTINCT matchid) AS n_sources,
    count(mag_g) AS n_mag_g, count(mag_r) AS n_mag_r, count(mag_i) AS n_mag_i
FROM convert_matchfiles
WHERE regexp_full_match(out_path, 'rc1[^/]/[^/]*/[^/]*_data[.]parquet')
GROUP BY out_path
