WITH merged AS ${newest_versions},
base AS (
    WITH log_updates AS (SELECT NULL::INT AS batch_no WHERE false) SELECT * FROM ${newest_versions}
),
earlier AS (WITH tutor_log AS (SELECT * FROM base) SELECT * FROM ${latest_demographics}),
later AS (WITH tutor_log AS (SELECT * FROM merged) SELECT * FROM ${latest_demographics})
SELECT student_id,
       CASE
           WHEN earlier.n_ages IS NULL THEN 'inserted'
           WHEN later.n_ages IS NULL THEN 'deleted'
           WHEN earlier.sex IS DISTINCT FROM later.sex THEN 'updated'
           WHEN earlier.age IS DISTINCT FROM later.age THEN 'updated'
           ELSE 'unchanged'
       END AS change_kind,
       earlier.sex AS old_sex, earlier.age AS old_age, later.sex, later.age
FROM earlier FULL JOIN later USING (student_id)
