WITH cells AS (
    SELECT (range // 120)::INT AS ra_bin, (range % 120)::INT AS dec_bin FROM range(48000)
)
SELECT ra_bin, dec_bin, count(star_id) AS n_matched
FROM cells
LEFT JOIN match_variable_stars ON ra_bin = trunc(ra / 0.9e0)::INT AND dec_bin = trunc(dec + 30)::INT
GROUP BY ra_bin, dec_bin
