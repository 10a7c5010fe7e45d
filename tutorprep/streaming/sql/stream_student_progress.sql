SELECT student_id, count(*) OVER student AS n_attempts, avg(label) OVER student AS total_pc,
       sum(step_duration) OVER student AS total_duration, row_id AS last_row_id,
       event_minute AS last_minute, session_id AS last_session_id, box AS last_box
FROM ${validate_attempts}
WINDOW student AS (PARTITION BY student_id)
QUALIFY row_number() OVER (student ORDER BY event_minute DESC, row_id DESC) = 1
