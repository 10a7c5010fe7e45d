WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id
               ORDER BY date_trunc('minute', ts), event_id, event_type NULLS LAST, amount NULLS LAST
           ) AS event_no
    FROM (SELECT *, if(isfinite(value), value, NULL) AS amount FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, event_no, event_id,
       if(amount IS NULL, NULL, sum(amount) OVER lifetime) AS total_value,
       count(*) FILTER (event_type IS DISTINCT FROM 'error') OVER lifetime / event_no AS success_pc,
       lag(event_type) OVER lifetime AS prev_event_type
FROM numbered
WINDOW lifetime AS (PARTITION BY user_id ORDER BY event_no)
