WITH keyed AS (
    SELECT student_id AS split_key FROM tutor_log
    UNION SELECT student_id FROM log_updates
    EXCEPT SELECT student_id FROM ${student_splits}
)
SELECT student_id, split_name, 'listed' AS origin FROM ${student_splits}
UNION ALL
SELECT split_key, split_name, 'hashed' FROM ${hashed_splits} WHERE split_key IS NOT NULL
