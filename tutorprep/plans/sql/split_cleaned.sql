SELECT split_name, attempt.*
FROM ${clean_log} AS attempt JOIN ${student_splits} USING (student_id)
WHERE split_name <> 'test'
