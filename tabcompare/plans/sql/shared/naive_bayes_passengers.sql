-- Multinomial Naive Bayes with smoothing 0.2 fitted on the prepared training rows,
-- and its hold-out predictions (highest score, smaller label on a tie).
slots AS (
    SELECT p.label, s.j, p.features[s.j] AS x
    FROM prepared p, range(1, 11) s(j)
    WHERE p.split = 'train'
),
class_rows AS (SELECT label, count(*) AS n_c FROM prepared WHERE split = 'train' GROUP BY label),
totals AS (SELECT sum(n_c) AS n, count(*) AS k FROM class_rows),
slot_sums AS (SELECT label, j, sum(x) AS s_cj FROM slots GROUP BY label, j),
class_sums AS (SELECT label, sum(s_cj) AS s_c FROM slot_sums GROUP BY label),
nb AS (
    SELECT c.label, ss.j,
           ln((c.n_c + 0.2) / (t.n + 0.2 * t.k)) AS log_prior,
           ln((ss.s_cj + 0.2) / (cs.s_c + 0.2 * 10)) AS log_theta
    FROM class_rows c, totals t, slot_sums ss, class_sums cs
    WHERE ss.label = c.label AND cs.label = c.label
),
test_rows AS (
    SELECT row_number() OVER () AS rid, passenger_id, label, features FROM prepared WHERE split = 'test'
),
scores AS (
    SELECT t.rid, t.passenger_id, t.label, nb.label AS cls,
           min(nb.log_prior) + sum(t.features[nb.j] * nb.log_theta) AS score
    FROM test_rows t JOIN nb ON true
    GROUP BY t.rid, t.passenger_id, t.label, nb.label
),
predictions AS (
    SELECT passenger_id, label, cls AS prediction
    FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, cls) AS pick FROM scores
    )
    WHERE pick = 1
)
