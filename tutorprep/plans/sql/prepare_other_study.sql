-- The other study's rows are put into the usual log's terms, so that the usual statements apply.
WITH named AS MATERIALIZED (
    SELECT file_name, field_no, coalesce(log_column, 'header ' || column_name) AS name
    FROM ${csv_header_names} LEFT JOIN ${expected_headers} USING (column_name)
),
layouts AS (
    SELECT file_name, list(name ORDER BY field_no) AS names FROM named GROUP BY file_name
),
records AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, file_name,
           map(names, [if(list_contains(markers, field), NULL, field)
                       FOR field IN list_resize(fields, len(names))]) AS cell
    FROM ${export_fields} JOIN layouts USING (file_name), (SELECT ${null_markers} AS markers)
    WHERE NOT is_header AND line_text <> '' AND len(fields) <= len(names)
      AND list_has_all(names, ['transaction_id', 'student_id', 'session_id', 'logged_time',
                               'duration_sec', 'problem_name', 'selection', 'input_text',
                               'outcome'])
),
tutor_log AS MATERIALIZED (
    SELECT row_id, cell['transaction_id'] AS transaction_id, cell['student_id'] AS student_id,
           cell['session_id'] AS session_id, cell['duration_sec'] AS duration_sec,
           cell['problem_name'] AS problem_name, cell['input_text'] AS input_text,
           cell['logged_time'] AS tutor_event_time,
           if(cell['outcome'] = 'HINT', 'INCORRECT', cell['outcome']) AS outcome,
           CASE
               WHEN problem_name IS DISTINCT FROM 'survey' THEN cell['selection']
               WHEN cell['selection'] = 'dorminComboBox2' THEN 'dorminComboBox1'
               WHEN cell['selection'] = 'dorminTextField2' THEN 'dorminTextField1'
           END AS selection,
           '' AS response_type, '' AS problem_view, '' AS attempt_at_step, '' AS condition_name,
           '' AS kc_default
    FROM records
)
SELECT row_id, file_name, split_name, transaction_id, student_id, session_id,
       if(cell['problem_name'] = 'warmUp', 'warm-up', cell['problem_name']) AS problem_name,
       cell['kc_unique_step'] AS kc_unique_step, cell['header CF (device)'] AS device,
       event_date, event_minute, sex AS first_language, age AS years_studied, problem_duration,
       total_duration, problem_pc, total_pc, step_order, cell['outcome'] AS outcome
FROM ${engineer_features_last_age}
JOIN records USING (row_id)
LEFT JOIN ${student_splits} USING (student_id)
