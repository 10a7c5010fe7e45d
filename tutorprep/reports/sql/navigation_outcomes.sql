SELECT problem_name, step_order, count(*) AS n_attempts, count(DISTINCT student_id) AS n_students,
       count(*) / sum(count(*)) OVER (PARTITION BY problem_name) AS problem_share,
       avg((outcome = 'CORRECT')::INT) AS correct_share, avg(step_duration) AS mean_duration
FROM ${engineer_features_last_age}
GROUP BY problem_name, step_order
