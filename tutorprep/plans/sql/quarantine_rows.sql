SELECT row_id, transaction_id, student_id, session_id, event_time, step_duration, outcome,
       selection, reasons
FROM ${checked_attempts}
WHERE reasons <> ''
