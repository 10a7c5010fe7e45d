WITH labelled AS (SELECT * FROM tutor_log WHERE outcome IN ('CORRECT', 'INCORRECT')),
per_value AS (
    SELECT column_name, count(*) AS n, count(*) FILTER (outcome = 'CORRECT') AS n_correct
    FROM labelled
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, outcome))))
    GROUP BY column_name, cell
)
SELECT column_name, count(*) AS n_values,
       sum(greatest(n_correct, n - n_correct)) / sum(n) AS purity,
       greatest(sum(n_correct), sum(n - n_correct)) / sum(n) AS baseline,
       count(*) / sum(n) AS distinct_ratio
FROM per_value
GROUP BY column_name
