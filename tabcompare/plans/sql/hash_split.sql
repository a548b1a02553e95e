-- Hash bucket of each labelled passenger's id and its split.
SELECT passenger_id,
       CAST(('0x' || substr(md5('42:' || passenger_id::VARCHAR), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket,
       CASE WHEN ('0x' || substr(md5('42:' || passenger_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM passengers
WHERE survived IS NOT NULL
