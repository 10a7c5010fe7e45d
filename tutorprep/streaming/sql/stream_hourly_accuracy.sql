SELECT date_trunc('hour', event_minute) AS hour_start, problem_name, count(*) AS n_attempts,
       avg(label) AS correct_share, avg(step_duration) AS mean_duration
FROM ${validate_attempts}
GROUP BY hour_start, problem_name
