-- The students that the list puts in exactly one split.
SELECT student_id, min(split_name) AS split_name
FROM split_assignments AS entry
WHERE student_id IS NOT NULL AND entry.split_name IN ('dev', 'cv', 'test')
GROUP BY student_id
HAVING count(DISTINCT entry.split_name) = 1
