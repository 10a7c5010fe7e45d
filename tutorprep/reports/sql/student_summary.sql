WITH marked AS (
    SELECT *,
           first(session_id) OVER (PARTITION BY student_id ORDER BY event_minute, row_id)
               AS first_session,
           first(session_id) OVER (PARTITION BY student_id ORDER BY event_minute DESC, row_id DESC)
               AS last_session
    FROM ${validate_attempts}
)
SELECT student_id, sex, age, count(DISTINCT session_id) AS n_sessions, count(*) AS n_attempts,
       sum(step_duration) AS total_duration, avg(label) AS correct_share,
       avg(label) FILTER (session_id = first_session) AS first_session_pc,
       avg(label) FILTER (session_id = last_session) AS last_session_pc
FROM marked LEFT JOIN ${latest_demographics} USING (student_id)
GROUP BY student_id, sex, age
