-- Frequency rank of each value of the string columns (null as '0'), most frequent 0.
WITH long AS (
    SELECT 'sex' AS column_name, coalesce(sex, '0') AS value FROM passengers
    UNION ALL SELECT 'embarked', coalesce(embarked, '0') FROM passengers
    UNION ALL SELECT 'cabin_type', coalesce(cabin_type, '0') FROM passengers
    UNION ALL SELECT 'user_residence', coalesce(user_residence, '0') FROM passengers
),
c AS (SELECT column_name, value, count(*) AS row_count FROM long GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1 AS DOUBLE) AS category_index,
       row_count
FROM c
