-- The rows of "keyed", with the bucket and the split of their split_key.
SELECT *, (('0x' || md5('42:' || split_key)[:8])::BIGINT % 10000)::INT AS bucket_no,
       CASE WHEN bucket_no < 2000 THEN 'dev' WHEN bucket_no < 9000 THEN 'cv' ELSE 'test' END
           AS split_name
FROM keyed
