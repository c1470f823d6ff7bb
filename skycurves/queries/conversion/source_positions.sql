SELECT * EXCLUDE (is_transient),
    floor((dec + 90) / (60e0 / 3600))::BIGINT AS zone,
    zone * 1000 + floor(ra)::BIGINT AS subzone
FROM mean_positions
WHERE NOT is_transient
