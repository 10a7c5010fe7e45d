SELECT student_id, session_id, min(event_minute) AS first_minute, max(event_minute) AS last_minute,
       count(*) AS n_attempts, count(DISTINCT problem_name) AS n_problems,
       sum(step_duration) AS session_duration, avg(label) AS correct_share,
       count(*) FILTER (step_order = 'Same') AS n_same,
       count(*) FILTER (step_order = 'Next') AS n_next,
       count(*) FILTER (step_order = 'Skip Ahead') AS n_skip_ahead,
       count(*) FILTER (step_order = 'Skip Back') AS n_skip_back
FROM ${validate_attempts} JOIN (SELECT row_id, step_order FROM ${step_order_nested}) USING (row_id)
GROUP BY student_id, session_id
