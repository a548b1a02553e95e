-- @with shared/filled_numeric_passengers.sql
SELECT f.passenger_id, ln(least(greatest(f.fare, b.lower), b.upper) + 1) AS fare
FROM filled f, bounds b
WHERE b.column_name = 'fare'
