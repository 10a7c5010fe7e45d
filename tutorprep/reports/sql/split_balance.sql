WITH marked AS (
    SELECT * REPLACE (coalesce(split_name, 'none') AS split_name),
           row_number() OVER (PARTITION BY student_id) = 1 AS once
    FROM ${engineer_features_last_age} LEFT JOIN ${student_splits} USING (student_id)
)
SELECT split_name, count(DISTINCT student_id) AS n_students, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS row_share,
       avg((outcome = 'CORRECT')::INT) AS correct_share, avg(step_duration) AS mean_duration,
       count(sex) FILTER (once) AS n_with_sex, count(age) FILTER (once) AS n_with_age,
       avg(age) FILTER (once) AS mean_age
FROM marked
GROUP BY split_name
