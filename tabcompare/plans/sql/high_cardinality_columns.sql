-- String columns with more than 1000 distinct non-null values.
WITH long AS (
    UNPIVOT (SELECT full_name, sex, ticket, cabin, cabin_type, embarked, user_residence, remarks FROM passengers)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, count(DISTINCT value) AS distinct_count
FROM long GROUP BY column_name HAVING count(DISTINCT value) > 1000
