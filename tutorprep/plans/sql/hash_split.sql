WITH keyed AS (
    SELECT student_id AS split_key, count(*) AS n_rows
    FROM tutor_log
    WHERE student_id IS NOT NULL
    GROUP BY student_id
)
SELECT split_key AS student_id, bucket_no, split_name, n_rows FROM ${hashed_splits}
