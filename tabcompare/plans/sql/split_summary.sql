-- Rows per split and label value of the hash split.
SELECT CASE WHEN ('0x' || substr(md5('42:' || passenger_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS split,
       survived,
       count(*) AS row_count
FROM passengers
WHERE survived IS NOT NULL
GROUP BY ALL
