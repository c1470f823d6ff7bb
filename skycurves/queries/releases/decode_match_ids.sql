WITH ids AS (
    SELECT DISTINCT matchid, localmatchid, filterid,
        CASE WHEN matchid BETWEEN 0 AND 99999999999999 THEN printf('%014d', matchid) END AS digits
    FROM release_detections
    WHERE dup = 0
)
SELECT matchid, localmatchid, filterid,
    digits[1]::INT AS id_type, digits[2:5]::INT AS id_field, digits[6:7]::INT AS id_channel,
    id_channel // 4 + 1 AS id_ccd, id_channel % 4 + 1 AS id_quadrant,
    digits[8]::INT AS id_filter, digits[9:14]::INT AS id_local,
    (id_type <= 1 AND id_channel <= 63 AND id_filter = filterid AND id_local = localmatchid)
        IS TRUE AS consistent
FROM ids
