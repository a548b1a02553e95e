-- Entries of accepted settings runs: whether each classifier can run on the run's target.
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'passengers'),
r AS (
    SELECT s.run_id, s.algorithm_list, c.column_name AS target
    FROM run_settings s LEFT JOIN cols c ON lower(s.target_column) = lower(c.column_name)
),
e AS (
    SELECT run_id, target, algorithm_list, unnest(generate_series(1, len(algorithm_list))) AS position
    FROM r WHERE len(algorithm_list) > 0
),
named AS (SELECT run_id, target, position, algorithm_list[position].name AS name FROM e),
rejected AS (
    SELECT run_id FROM r WHERE target IS NULL
    UNION
    SELECT run_id FROM named WHERE name IS NOT NULL AND name NOT IN ('LogisticRegression', 'LinearSVC',
        'NaiveBayes', 'RandomForestClassifier', 'GBTClassifier', 'DecisionTreeClassifier',
        'MultilayerPerceptronClassifier', 'OneVsRest')
),
long AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM passengers) ON COLUMNS(*) INTO NAME target VALUE value
),
k AS (SELECT target, count(DISTINCT value) AS n_classes FROM long GROUP BY target)
SELECT n.run_id, CAST(n.position AS INTEGER) AS position, n.name AS classifier, k.n_classes,
       (n.name NOT IN ('LinearSVC', 'GBTClassifier') OR k.n_classes = 2) AS eligible,
       CASE WHEN n.name NOT IN ('LinearSVC', 'GBTClassifier') OR k.n_classes = 2 THEN NULL
            ELSE 'binary only' END AS reason
FROM named n JOIN k USING (target)
WHERE n.name IS NOT NULL AND n.run_id NOT IN (SELECT run_id FROM rejected)
