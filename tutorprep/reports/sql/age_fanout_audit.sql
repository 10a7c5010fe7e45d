WITH ages AS (
    SELECT student_id, count(age) AS n_ages, min(age) AS min_age, max(age) AS max_age
    FROM ${survey_demographics}
    GROUP BY student_id
    HAVING n_ages > 1
),
with_all AS (
    SELECT student_id, count(*) AS n_engineered,
           count(*) FILTER (step_order = 'Same') AS n_same_all, sum(step_duration) AS duration
    FROM ${engineer_features}
    GROUP BY student_id
),
with_last AS (
    SELECT student_id, count(*) AS n_attempts,
           count(*) FILTER (step_order = 'Same') AS n_same_last, sum(step_duration) AS duration
    FROM ${engineer_features_last_age}
    GROUP BY student_id
)
SELECT ages.*, n_attempts, n_engineered, n_same_all, n_same_last,
       coalesce(with_all.duration - with_last.duration, 0) AS extra_duration
FROM ages JOIN with_all USING (student_id) JOIN with_last USING (student_id)
