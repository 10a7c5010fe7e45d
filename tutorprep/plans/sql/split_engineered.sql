SELECT split_name, attempt.*
FROM ${engineer_features} AS attempt JOIN ${student_splits} USING (student_id)
