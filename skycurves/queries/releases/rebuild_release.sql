SELECT 'detection_rows' AS measure, count(*) AS amount FROM build_detection_table
UNION ALL SELECT 'min_zone', min(zone) FROM build_detection_table
UNION ALL SELECT 'max_zone', max(zone) FROM build_detection_table
UNION ALL SELECT 'previous_detection_rows', count(*) FROM release_detections
UNION ALL SELECT 'object_rows', count(*) FROM combine_band_shards
UNION ALL SELECT 'objects', count(*) FROM build_object_light_curves
UNION ALL SELECT 'observations', count(*) FROM best_match_per_exposure WHERE filterid IN (1, 2, 3)
UNION ALL SELECT 'shards', count(*) FROM resume_band_build
UNION ALL SELECT 'footprint_cells', count(*) FROM object_footprint WHERE n_rows > 0
UNION ALL SELECT 'variable_stars_matched', sum(n_matched)::BIGINT FROM variable_star_footprint
