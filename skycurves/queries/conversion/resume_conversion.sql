WITH files AS (
    SELECT *, unnest(['full', 'positions_only']) AS run_mode,
        replace(file_path, '.pytable', '_data.parquet') AS data_path,
        replace(file_path, '.pytable', '_pos.parquet') AS pos_path
    FROM matchfiles
),
targets AS (SELECT *, if(run_mode = 'full', data_path, pos_path) AS target FROM files),
judged AS (
    SELECT *,
        CASE
            WHEN target IN (SELECT out_path FROM converted_files) THEN 'skipped'
            WHEN fieldid BETWEEN 0 AND 9999 AND ccdid BETWEEN 1 AND 16
                AND quadrantid BETWEEN 1 AND 4 AND filterid BETWEEN 1 AND 3 THEN 'converted'
            ELSE 'rejected'
        END AS outcome
    FROM targets
)
SELECT file_id, run_mode, target AS out_path, outcome,
    (SELECT count(*) FROM convert_matchfiles written
        WHERE written.out_path = data_path AND outcome = 'converted' AND run_mode = 'full'
    ) AS n_data_rows,
    (SELECT count(*) FROM convert_positions_only written
        WHERE written.out_path = pos_path AND outcome = 'converted'
    ) AS n_pos_rows
FROM judged
