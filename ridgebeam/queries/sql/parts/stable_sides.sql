sides AS (
    SELECT
        home_id,
        (('0x' || md5('42:' || home_id)[:8])::BIGINT % 10000)::INT AS bucket_no,
        CASE WHEN bucket_no < 2000 THEN 'test' ELSE 'train' END AS split_name
    FROM homes
)
