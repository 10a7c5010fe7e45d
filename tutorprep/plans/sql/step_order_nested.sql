SELECT row_id, student_id, session_id, problem_name, box,
       lag(box) OVER (PARTITION BY student_id, session_id ORDER BY event_minute, row_id)
           AS prev_box,
       box - prev_box AS box_delta,
       CASE
           WHEN box_delta IS NULL THEN 'First'
           WHEN box_delta = 0 THEN 'Same'
           WHEN box_delta = 1 THEN 'Next'
           WHEN box_delta > 1 THEN 'Skip Ahead'
           ELSE 'Skip Back'
       END AS step_order,
       label
FROM ${validate_attempts}
