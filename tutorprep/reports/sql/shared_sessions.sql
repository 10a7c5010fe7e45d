SELECT session_id, count(DISTINCT student_id) AS n_students, count(*) AS n_attempts,
       min(event_minute) AS first_minute, max(event_minute) AS last_minute,
       count(DISTINCT split_name) AS n_splits, n_splits > 1 AS crosses_splits
FROM ${validate_attempts} LEFT JOIN ${student_splits} USING (student_id)
GROUP BY session_id
HAVING n_students > 1
