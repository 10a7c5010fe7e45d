WITH placed AS (
    SELECT student_id,
           count(*) OVER (PARTITION BY student_id, event_minute) > 1 AS is_tied,
           row_number() OVER (PARTITION BY student_id ORDER BY event_minute, row_id)
               <> row_number() OVER (PARTITION BY student_id ORDER BY event_ts, row_id) AS is_moved,
           max(event_minute) OVER (PARTITION BY student_id ORDER BY row_id)
               > event_minute AS is_late
    FROM ${validate_attempts}
)
SELECT student_id, count(*) AS n_attempts, count(*) FILTER (is_tied) AS n_tied,
       count(*) FILTER (is_moved) AS n_moved, count(*) FILTER (is_late) AS n_late
FROM placed
GROUP BY student_id
