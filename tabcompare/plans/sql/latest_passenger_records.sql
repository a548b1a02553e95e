-- Each passenger's row with the latest recorded_at.
SELECT * EXCLUDE (pick)
FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS pick
    FROM passengers
)
WHERE pick = 1
