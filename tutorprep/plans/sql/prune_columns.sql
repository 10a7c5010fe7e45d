WITH places AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE tutor_log)),
kept AS (
    SELECT column_name, n_rows, n_rows - n_nulls AS n_filled
    FROM ${profile_columns}
    WHERE verdict = 'keep'
       OR column_name IN ('transaction_id', 'student_id', 'session_id', 'outcome')
    UNION ALL
    SELECT 'row_id', count(*), count(row_id) FROM tutor_log
)
SELECT column_name, (row_number() OVER (ORDER BY place) - 1)::INT AS column_no, n_rows, n_filled
FROM kept JOIN places USING (column_name)
