WITH sightings AS (SELECT DISTINCT file_id, matchid, expid, true AS seen FROM assign_match_ids),
chances AS (
    SELECT matchid, expid, seen,
        count(seen) OVER (PARTITION BY matchid ORDER BY expid) AS seen_so_far
    FROM (SELECT DISTINCT file_id, matchid FROM sightings)
    JOIN (SELECT DISTINCT file_id, expid FROM sightings) USING (file_id)
    LEFT JOIN sightings USING (file_id, matchid, expid)
),
longest AS (
    SELECT matchid, count(*) AS misses, min(expid) AS first_expid
    FROM chances
    WHERE seen IS NULL
    GROUP BY matchid, seen_so_far
    QUALIFY row_number() OVER (PARTITION BY matchid ORDER BY misses DESC, first_expid) = 1
)
SELECT matchid, count(*) AS n_exposures, count(seen) AS n_seen, count(*) - count(seen) AS n_missed,
    coalesce(max(misses), 0) AS longest_miss, max(first_expid) AS miss_start_expid
FROM chances
LEFT JOIN longest USING (matchid)
GROUP BY matchid
