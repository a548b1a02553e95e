-- @with shared/prepared_passengers.sql shared/naive_bayes_passengers.sql
SELECT passenger_id, label, prediction FROM predictions
