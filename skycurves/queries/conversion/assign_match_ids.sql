SELECT * EXCLUDE (is_transient) FROM accepted_detections WHERE NOT is_transient
