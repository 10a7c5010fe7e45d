-- The unique names in the usual header, and the log's column for each.
SELECT * FROM (VALUES
    ('Row', 'export_row'),
    ('Sample Name', 'sample_name'),
    ('Transaction Id', 'transaction_id'),
    ('Anon Student Id', 'student_id'),
    ('Session Id', 'session_id'),
    ('Time', 'logged_time'),
    ('Time Zone', 'time_zone'),
    ('Duration (sec)', 'duration_sec'),
    ('Student Response Type', 'response_type'),
    ('Student Response Subtype', 'response_subtype'),
    ('Tutor Response Type', 'tutor_response_type'),
    ('Tutor Response Subtype', 'tutor_response_subtype'),
    ('Level (Section)', 'level_section'),
    ('Problem Name', 'problem_name'),
    ('Problem View', 'problem_view'),
    ('Problem Start Time', 'problem_start_time'),
    ('Step Name', 'step_name'),
    ('Attempt At Step', 'attempt_at_step'),
    ('Is Last Attempt', 'is_last_attempt'),
    ('Outcome', 'outcome'),
    ('Selection', 'selection'),
    ('Selection.1', 'selection_1'),
    ('Action', 'action_name'),
    ('Action.1', 'action_1'),
    ('Input', 'input_text'),
    ('Input.1', 'input_1'),
    ('Feedback Text', 'feedback_text'),
    ('Feedback Classification', 'feedback_classification'),
    ('Help Level', 'help_level'),
    ('Total Num Hints', 'total_num_hints'),
    ('Condition Name', 'condition_name'),
    ('KC (Default)', 'kc_default'),
    ('KC Category (Default)', 'kc_category_default'),
    ('KC (tutored-only)', 'kc_tutored'),
    ('KC Category (tutored-only)', 'kc_category_tutored'),
    ('KC (tutored-only-description)', 'kc_description'),
    ('KC Category (tutored-only-description)', 'kc_category_description'),
    ('KC (skill-tutorONLY)', 'kc_skill'),
    ('KC Category (skill-tutorONLY)', 'kc_category_skill'),
    ('KC (produce_explain-tutorONLY)', 'kc_produce_explain'),
    ('KC Category (produce_explain-tutorONLY)', 'kc_category_produce_explain'),
    ('KC (answer-tutorONLY)', 'kc_answer'),
    ('KC Category (answer-tutorONLY)', 'kc_category_answer'),
    ('KC (Single-KC)', 'kc_single'),
    ('KC Category (Single-KC)', 'kc_category_single'),
    ('KC (Unique-step)', 'kc_unique_step'),
    ('KC Category (Unique-step)', 'kc_category_unique_step'),
    ('School', 'school'),
    ('Class', 'class_name'),
    ('CF (tool_event_time)', 'tool_event_time'),
    ('CF (tutor_event_time)', 'tutor_event_time'),
    ('Unnamed: 51', 'unnamed_51'),
    ('Unnamed: 52', 'unnamed_52')
) AS names (column_name, log_column)
