WITH zones AS (
    SELECT zone, 3700 + 150 * floor((zone - 3700) / 150)::BIGINT AS band_start,
        count(*) AS n, count(*) FILTER (dup = 0) AS n_home
    FROM build_detection_table
    GROUP BY zone
),
bands AS (
    SELECT unnest(generate_series(min(band_start), max(band_start), 150)) AS band_start FROM zones
)
SELECT band_start, band_start + 150 AS band_end,
    coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n_home), 0)::BIGINT AS n_home_rows,
    min(zone) AS min_zone, max(zone) AS max_zone,
    first(zone ORDER BY n DESC, zone) AS busiest_zone, coalesce(max(n), 0) AS busiest_rows
FROM bands
LEFT JOIN zones USING (band_start)
GROUP BY band_start
