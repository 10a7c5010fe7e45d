WITH marked AS (
    SELECT *, count(DISTINCT session_id) OVER (PARTITION BY student_id, event_minute) AS n_sessions
    FROM ${validate_attempts}
)
SELECT student_id, count(*) AS n_attempts, count(DISTINCT event_minute) AS n_active_minutes,
       count(DISTINCT event_minute) FILTER (n_sessions > 1) AS n_parallel_minutes,
       max(n_sessions) AS max_parallel_sessions
FROM marked
GROUP BY student_id
HAVING n_parallel_minutes >= 5
