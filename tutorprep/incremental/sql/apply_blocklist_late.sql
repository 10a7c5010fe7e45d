WITH stored AS (
    WITH blocked_transactions AS (SELECT NULL::VARCHAR AS transaction_id)
    SELECT * FROM ${validate_attempts}
)
SELECT row_id, stored.student_id,
       CASE
           WHEN n_so_far IS NULL THEN 'deleted'
           WHEN bool_or(n_so_far IS NULL)
               OVER (PARTITION BY stored.student_id ORDER BY stored.event_minute, row_id)
               THEN 'repaired'
           ELSE 'unchanged'
       END AS change_kind,
       n_so_far, total_pc, total_duration
FROM stored LEFT JOIN ${running_progress} USING (row_id)
