-- Perceptron size of each accepted run listing it: 64 (features + 1) + 65 classes.
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'passengers'),
r AS (
    SELECT s.run_id, s.algorithm_list, c.column_name AS target
    FROM run_settings s LEFT JOIN cols c ON lower(s.target_column) = lower(c.column_name)
),
e AS (
    SELECT run_id, target, algorithm_list, unnest(generate_series(1, len(algorithm_list))) AS position
    FROM r WHERE len(algorithm_list) > 0
),
named AS (SELECT run_id, target, algorithm_list[position].name AS name FROM e),
rejected AS (
    SELECT run_id FROM r WHERE target IS NULL
    UNION
    SELECT run_id FROM named WHERE name IS NOT NULL AND name NOT IN ('LogisticRegression', 'LinearSVC',
        'NaiveBayes', 'RandomForestClassifier', 'GBTClassifier', 'DecisionTreeClassifier',
        'MultilayerPerceptronClassifier', 'OneVsRest')
),
runs AS (
    SELECT DISTINCT run_id, target FROM named
    WHERE name = 'MultilayerPerceptronClassifier' AND run_id NOT IN (SELECT run_id FROM rejected)
),
long AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM passengers) ON COLUMNS(*) INTO NAME target VALUE value
),
k AS (SELECT target, count(DISTINCT value) AS n_classes FROM long GROUP BY target),
feats AS (
    SELECT run_id, target, CASE WHEN target IN ('ticket_class', 'age', 'siblings_spouses', 'parents_children',
        'fare', 'account_balance', 'is_member', 'sex', 'embarked', 'cabin_type') THEN 9 ELSE 10 END AS n_features
    FROM runs
)
SELECT run_id, CAST(n_features AS INTEGER) AS n_features, n_classes,
       CAST(64 * (n_features + 1) + 65 * n_classes AS BIGINT) AS n_weights
FROM feats JOIN k USING (target)
