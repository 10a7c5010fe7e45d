-- The cleaned attempts with the rules that each breaks; reasons is empty for a valid one.
WITH parsed AS (
    SELECT *,
           try_cast(regexp_extract(
               event_time,
               '^([0-9]{4}-[0-9]{2}-[0-9]{2} '
                   || '([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?)( |$)',
               1) AS TIMESTAMP) AS event_ts,
           if(contains(selection, 'Box'), substr(selection, strpos(selection, 'Box') + 3), NULL)
               AS box_text
    FROM ${clean_log}
)
SELECT *,
       concat_ws(',',
           if(student_id IS NULL, 'student', NULL),
           if(session_id IS NULL, 'session', NULL),
           if(year(event_ts) >= 1, NULL, 'time'),
           if(NOT regexp_full_match(trim(step_duration, ' '), '-?[0-9]{1,9}([.][0-9]+)?'),
              'duration', NULL),
           if(outcome IN ('CORRECT', 'INCORRECT'), NULL, 'outcome'),
           if(regexp_full_match(box_text, '[0-9]{1,9}'), NULL, 'selection')) AS reasons
FROM parsed
