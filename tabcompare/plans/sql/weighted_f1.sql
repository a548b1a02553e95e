-- @with shared/prepared_passengers.sql shared/naive_bayes_passengers.sql
, classes AS (SELECT DISTINCT label AS c FROM predictions),
per AS (
    SELECT c,
           (SELECT count(*) FROM predictions WHERE label = c) AS true_count,
           (SELECT count(*) FROM predictions WHERE prediction = c) AS predicted_count,
           (SELECT count(*) FROM predictions WHERE label = c AND prediction = c) AS tp
    FROM classes
)
SELECT sum(true_count * (2.0 * tp / (true_count + predicted_count))) / sum(true_count) AS f1 FROM per
