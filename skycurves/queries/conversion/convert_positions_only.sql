SELECT * EXCLUDE (is_transient) FROM position_outputs WHERE NOT is_transient
