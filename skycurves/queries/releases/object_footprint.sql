WITH cells AS (
    SELECT (range // 120)::INT AS ra_bin, (range % 120)::INT AS dec_bin FROM range(48000)
)
SELECT ra_bin, dec_bin, dec_bin + 120 * ra_bin AS cell_index,
    0.9e0 * ra_bin AS ra_low, dec_bin - 30e0 AS dec_low,
    count(objid) AS n_rows, count(*) FILTER (dup = 0) AS n_objects
FROM cells
LEFT JOIN combine_band_shards ON ra_bin = trunc(ra / 0.9e0)::INT AND dec_bin = trunc(dec + 30)::INT
GROUP BY ra_bin, dec_bin
