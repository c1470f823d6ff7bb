SELECT source_table, det_id, file_id, matchid, reason
FROM screened_detections
WHERE reason IS NOT NULL
