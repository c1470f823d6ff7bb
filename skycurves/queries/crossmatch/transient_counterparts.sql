WITH closest AS (
    SELECT t.matchid AS transient_id, s.matchid AS source_id, separation(t, s) AS sep_arcsec
    FROM mean_positions t
    JOIN source_positions s
        ON t.dec BETWEEN s.dec - 0.005 AND s.dec + 0.005 AND separation(t, s) < 5
    WHERE t.is_transient
    QUALIFY sep_arcsec <= min(sep_arcsec) OVER (PARTITION BY transient_id) + 1e-6
)
SELECT matchid AS transient_id, nrec, source_id, sep_arcsec,
    CASE WHEN sep_arcsec < 1.5 THEN 'on_source' WHEN sep_arcsec < 5 THEN 'near_source'
        ELSE 'isolated' END AS relation
FROM mean_positions
LEFT JOIN closest ON closest.transient_id = matchid
WHERE is_transient
QUALIFY row_number() OVER (PARTITION BY matchid ORDER BY source_id) = 1
