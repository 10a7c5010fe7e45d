SELECT row_id, row_number() OVER (ORDER BY student_id, event_minute, row_id) - 1 AS sort_no,
       student_id, event_minute
FROM ${validate_attempts}
