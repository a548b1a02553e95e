-- Null count and percentage of every passengers column that has nulls.
WITH n AS (SELECT count(*) AS n_rows FROM passengers),
c AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM passengers)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       100.0::DOUBLE * null_count / n_rows AS null_percent
FROM c, n
WHERE null_count > 0
