WITH headers AS (SELECT * FROM ${csv_header_names} WHERE file_ok),
records AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, file_name, fields
    FROM ${export_fields}
    JOIN (SELECT file_name, count(*) AS width FROM headers GROUP BY file_name) USING (file_name)
    WHERE NOT is_header AND line_text <> '' AND len(fields) <= width
),
cells AS (
    SELECT row_id, file_name, log_column,
           if(list_contains(${null_markers}, fields[field_no + 1]), NULL, fields[field_no + 1])
               AS cell
    FROM records JOIN headers USING (file_name) JOIN ${expected_headers} USING (column_name)
)
SELECT * FROM cells PIVOT (first(cell) FOR log_column IN (
    'export_row', 'sample_name', 'transaction_id', 'student_id', 'session_id', 'logged_time',
    'time_zone', 'duration_sec', 'response_type', 'response_subtype', 'tutor_response_type',
    'tutor_response_subtype', 'level_section', 'problem_name', 'problem_view',
    'problem_start_time', 'step_name', 'attempt_at_step', 'is_last_attempt', 'outcome',
    'selection', 'selection_1', 'action_name', 'action_1', 'input_text', 'input_1',
    'feedback_text', 'feedback_classification', 'help_level', 'total_num_hints',
    'condition_name', 'kc_default', 'kc_category_default', 'kc_tutored', 'kc_category_tutored',
    'kc_description', 'kc_category_description', 'kc_skill', 'kc_category_skill',
    'kc_produce_explain', 'kc_category_produce_explain', 'kc_answer', 'kc_category_answer',
    'kc_single', 'kc_category_single', 'kc_unique_step', 'kc_category_unique_step', 'school',
    'class_name', 'tool_event_time', 'tutor_event_time', 'unnamed_51', 'unnamed_52'
))
