WITH points AS (
    SELECT *, floor(mjd)::BIGINT AS night, cos(radians(dec)) * cos(radians(ra)) AS x,
        cos(radians(dec)) * sin(radians(ra)) AS y, sin(radians(dec)) AS z
    FROM (SELECT DISTINCT * FROM accepted_detections WHERE is_transient)
    QUALIFY count(*) OVER (PARTITION BY matchid) = 1
),
triples AS (
    SELECT a.det_id AS det_id1, b.det_id AS det_id2, c.det_id AS det_id3, file_id, night,
        separation(a, c) / (c.mjd - a.mjd) AS speed, radians(separation(a, c) / 3600) AS arc,
        (b.mjd - a.mjd) / (c.mjd - a.mjd) AS done,
        sin((1 - done) * arc) / sin(arc) AS of_a, sin(done * arc) / sin(arc) AS of_c,
        sqrt(pow(of_a * a.x + of_c * c.x - b.x, 2) + pow(of_a * a.y + of_c * c.y - b.y, 2)
            + pow(of_a * a.z + of_c * c.z - b.z, 2)) AS miss_chord
    FROM points a
    JOIN points b USING (file_id, night)
    JOIN points c USING (file_id, night)
    WHERE a.mjd < b.mjd AND b.mjd < c.mjd AND separation(a, c) >= 3
)
SELECT det_id1, det_id2, det_id3, file_id, night, speed
FROM triples
WHERE speed <= 1200 AND miss_chord < 2 * sin(radians(1e0 / 7200))
