WITH RECURSIVE sittings AS (
    SELECT DISTINCT student_id, session_id FROM tutor_log WHERE student_id IS NOT NULL
),
reachable (student_id, other_id) AS (
    SELECT student_id, student_id FROM sittings
    UNION
    SELECT reachable.student_id, theirs.student_id
    FROM reachable
    JOIN sittings AS ours ON ours.student_id = reachable.other_id
    JOIN sittings AS theirs ON theirs.session_id = ours.session_id
),
keyed AS (
    SELECT student_id, min(other_id) AS split_key, count(*) AS group_size
    FROM reachable
    GROUP BY student_id
)
SELECT student_id, split_key AS group_id, group_size, split_name FROM ${hashed_splits}
