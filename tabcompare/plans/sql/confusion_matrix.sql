-- @with shared/prepared_passengers.sql shared/naive_bayes_passengers.sql
SELECT label, prediction, count(*) AS row_count FROM predictions GROUP BY label, prediction
