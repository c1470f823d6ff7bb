SELECT * EXCLUDE (with_transients) FROM subzone_views WHERE NOT with_transients
