-- Frequency rank of each value of the string features (null as '0') among the training rows.
WITH train AS (
    SELECT sex, embarked, cabin_type FROM passengers
    WHERE survived IS NOT NULL AND ('0x' || substr(md5('42:' || passenger_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
),
long AS (
    SELECT 'sex' AS column_name, coalesce(sex, '0') AS value FROM train
    UNION ALL SELECT 'embarked', coalesce(embarked, '0') FROM train
    UNION ALL SELECT 'cabin_type', coalesce(cabin_type, '0') FROM train
),
c AS (SELECT column_name, value, count(*) AS row_count FROM long GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1 AS DOUBLE) AS category_index,
       row_count
FROM c
