-- @with shared/prepared_passengers.sql shared/naive_bayes_passengers.sql
, classes AS (SELECT label AS c FROM predictions UNION SELECT prediction FROM predictions),
per AS (
    SELECT c AS label,
           (SELECT count(*) FROM predictions WHERE label = c) AS true_count,
           (SELECT count(*) FROM predictions WHERE prediction = c) AS predicted_count,
           (SELECT count(*) FROM predictions WHERE label = c AND prediction = c) AS tp
    FROM classes
)
SELECT label, true_count, predicted_count,
       CASE WHEN predicted_count > 0 THEN tp / predicted_count ELSE 0.0 END AS precision,
       CASE WHEN true_count > 0 THEN tp / true_count ELSE 0.0 END AS recall,
       CASE WHEN true_count + predicted_count > 0 THEN 2.0 * tp / (true_count + predicted_count) ELSE 0.0 END AS f1
FROM per
