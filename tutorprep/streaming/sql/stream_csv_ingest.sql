WITH files AS (
    SELECT file_name, bool_and(file_ok) AS accepted, count(*) AS width
    FROM ${csv_header_names}
    GROUP BY file_name
),
overlong AS (
    SELECT file_name, count(*) FILTER (accepted AND len(fields) > width) AS n_quarantined
    FROM ${export_fields} JOIN files USING (file_name)
    GROUP BY file_name
)
SELECT file_name, accepted, count(row_id) AS n_loaded, n_quarantined,
       count(DISTINCT student_id) AS n_students, count(outcome) AS n_graded
FROM files JOIN overlong USING (file_name) LEFT JOIN ${read_log_csv} USING (file_name)
GROUP BY file_name, accepted, n_quarantined
