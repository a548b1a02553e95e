-- @with shared/prepared_passengers.sql shared/naive_bayes_passengers.sql
SELECT count(*) AS n_test,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy_pct
FROM predictions
