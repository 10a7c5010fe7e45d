SELECT row_id, student_id, event_minute, count(*) OVER lifetime AS n_so_far,
       (sum(label) OVER lifetime)::BIGINT AS correct_so_far, correct_so_far / n_so_far AS total_pc,
       if(step_duration IS NULL, NULL, sum(step_duration) OVER lifetime) AS total_duration
FROM ${validate_attempts}
WINDOW lifetime AS (PARTITION BY student_id ORDER BY event_minute, row_id)
