WITH timeline AS (SELECT *, event_ts AS moment, 1 AS copy_no FROM ${validate_attempts})
SELECT row_id, student_id, session_id, event_ts, problem_duration, total_duration, problem_pc,
       total_pc, step_order
FROM ${running_features}
