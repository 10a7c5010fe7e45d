WITH listed AS (
    SELECT student_id, count(*) AS n_listed,
           string_agg(DISTINCT split_name, ',' ORDER BY split_name)
               FILTER (split_name IN ('dev', 'cv', 'test')) AS split_names
    FROM split_assignments
    GROUP BY student_id
),
logged AS (SELECT student_id, count(*) AS n_logged FROM tutor_log GROUP BY student_id)
SELECT student_id,
       CASE
           WHEN n_listed IS NULL THEN 'unlisted'
           WHEN split_names IS NULL THEN 'bad_name'
           WHEN contains(split_names, ',') THEN 'conflict'
           ELSE 'assigned'
       END AS finding,
       split_names, coalesce(n_listed, 0) AS n_entries, coalesce(n_logged, 0) AS n_log_rows
FROM listed FULL JOIN logged USING (student_id)
WHERE student_id IS NOT NULL
