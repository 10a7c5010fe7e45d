WITH cells AS (
    SELECT * FROM tutor_log UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT column_name, (SELECT count(*) FROM tutor_log) AS n_rows,
       (SELECT count(*) FROM tutor_log) - count(cell) AS n_nulls,
       count(DISTINCT cell) AS n_distinct,
       CASE
           WHEN n_distinct = 0 THEN 'empty'
           WHEN n_distinct = 1 THEN 'constant'
           WHEN 10 * count(cell) < (SELECT count(*) FROM tutor_log) THEN 'sparse'
           ELSE 'keep'
       END AS verdict
FROM (DESCRIBE tutor_log) LEFT JOIN cells USING (column_name)
WHERE column_name <> 'row_id'
GROUP BY column_name
