SELECT row_id, student_id, session_id, problem_name, problem_view,
       count(*) OVER visit AS n_so_far, (sum(label) OVER visit)::BIGINT AS correct_so_far,
       correct_so_far / n_so_far AS visit_pc,
       if(step_duration IS NULL, NULL, sum(step_duration) OVER visit) AS visit_duration
FROM ${validate_attempts}
WINDOW visit AS (PARTITION BY student_id, session_id, problem_name, problem_view
                 ORDER BY event_minute, row_id)
