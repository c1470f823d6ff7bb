SELECT (floor((dec + 90) / (60e0 / 3600)) * 1000 + floor(ra))::BIGINT AS subzone,
    count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM assign_match_ids
GROUP BY subzone
QUALIFY approx_rows * 1000 >= total_rows
