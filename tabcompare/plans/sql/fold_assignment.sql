-- Cross-validation fold of each training row of the hash split.
SELECT passenger_id,
       CAST(('0x' || substr(md5('7:' || passenger_id::VARCHAR), 1, 8))::BIGINT % 4 AS INTEGER) AS fold
FROM passengers
WHERE survived IS NOT NULL
  AND ('0x' || substr(md5('42:' || passenger_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
