WITH batches AS (
    SELECT batch_no, column_name, count(*) AS batch_rows, count(*) - count(cell) AS batch_nulls,
           CASE
               WHEN count(cell) = 0 THEN 'empty'
               WHEN count(DISTINCT cell) = 1 THEN 'constant'
               WHEN 10 * batch_nulls > 9 * batch_rows THEN 'sparse'
               ELSE 'keep'
           END AS batch_verdict
    FROM (SELECT DISTINCT ON (update_id) * FROM log_updates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (update_id, batch_no))))
    GROUP BY batch_no, column_name
)
SELECT batches.*, verdict AS base_verdict, verdict <> batch_verdict AS drifted
FROM batches JOIN ${profile_columns} USING (column_name)
