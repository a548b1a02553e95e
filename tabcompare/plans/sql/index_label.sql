-- Survival label as a class index: values by falling count, ties by ascending text.
WITH kept AS (SELECT passenger_id, survived FROM passengers WHERE survived IS NOT NULL),
v AS (
    SELECT survived::VARCHAR AS value,
           CAST(row_number() OVER (ORDER BY count(*) DESC, survived::VARCHAR) - 1 AS DOUBLE) AS label
    FROM kept GROUP BY survived
)
SELECT passenger_id, survived, label FROM kept JOIN v ON kept.survived::VARCHAR = v.value
