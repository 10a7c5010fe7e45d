WITH first_rows AS (
    SELECT * FROM ${validate_attempts}
    WINDOW walk AS (PARTITION BY session_id ORDER BY student_id, event_minute, row_id)
    QUALIFY row_number() OVER walk = 1
)
SELECT session_id, row_number() OVER (ORDER BY student_id, event_minute, row_id) - 1 AS session_no,
       student_id, event_minute, row_id AS first_row_id
FROM first_rows
