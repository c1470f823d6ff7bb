WITH points AS (
    SELECT mag::DOUBLE AS a, magerr::DOUBLE AS b,
        min(a) OVER () AS min1, (max(a) OVER () - min1) / 100 AS step1,
        min(b) OVER () AS min2, (max(b) OVER () - min2) / 50 AS step2
    FROM assign_match_ids
    WHERE mag IS NOT NULL AND magerr IS NOT NULL
),
counted AS (
    SELECT if(step1 = 0, 0, least(floor((a - min1) / step1), 99))::INT AS bin1,
        if(step2 = 0, 0, least(floor((b - min2) / step2), 49))::INT AS bin2, count(*) AS n
    FROM points
    GROUP BY ALL
),
cells AS (
    SELECT *, unnest(range(5000)) AS cell
    FROM (SELECT DISTINCT min1, step1, min2, step2 FROM points)
)
SELECT (cell // 50)::INT AS bin1, (cell % 50)::INT AS bin2,
    min1 + (cell // 50) * step1 AS low1, min2 + (cell % 50) * step2 AS low2,
    coalesce(n, 0) AS n_rows
FROM cells
LEFT JOIN counted ON cell = counted.bin1 * 50 + counted.bin2
