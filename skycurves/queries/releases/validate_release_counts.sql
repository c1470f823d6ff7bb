SELECT 'detections' AS table_name, count(*) AS n_rows, count(*) FILTER (dup = 0) AS n_home_rows,
    min(zone) AS min_zone, max(zone) AS max_zone
FROM build_detection_table
UNION ALL
SELECT 'objects', count(*), count(*) FILTER (dup = 0), min(zone), max(zone)
FROM combine_band_shards
UNION ALL
SELECT 'previous_detections', count(*), count(*) FILTER (dup = 0), min(zone), max(zone)
FROM release_detections
