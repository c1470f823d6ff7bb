SELECT * EXCLUDE (alt_zone, alt_subzone) FROM position_outputs
