SELECT if(contains(reasons, 'time'), 'unknown', event_time[:10]) AS event_day, count(*) AS n_rows,
       count(*) FILTER (reasons <> '') AS n_invalid,
       count(*) FILTER (contains(reasons, 'student')) AS bad_student,
       count(*) FILTER (contains(reasons, 'session')) AS bad_session,
       count(*) FILTER (contains(reasons, 'time')) AS bad_time,
       count(*) FILTER (contains(reasons, 'duration')) AS bad_duration,
       count(*) FILTER (contains(reasons, 'outcome')) AS bad_outcome,
       count(*) FILTER (contains(reasons, 'selection')) AS bad_selection
FROM ${checked_attempts}
GROUP BY event_day
