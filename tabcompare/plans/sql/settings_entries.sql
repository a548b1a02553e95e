-- Every settings run's classifier entries with target check and status.
WITH cols AS (SELECT lower(column_name) AS lc FROM information_schema.columns WHERE table_name = 'passengers'),
r AS (
    SELECT run_id, algorithm_list,
           coalesce(lower(target_column) IN (SELECT lc FROM cols), false) AS target_ok
    FROM run_settings
),
e AS (
    SELECT run_id, target_ok, algorithm_list, unnest(generate_series(1, len(algorithm_list))) AS position
    FROM r WHERE len(algorithm_list) > 0
)
SELECT run_id, CAST(position AS INTEGER) AS position, algorithm_list[position].name AS name, target_ok,
       CASE WHEN algorithm_list[position].name IS NULL THEN 'ignored'
            WHEN algorithm_list[position].name IN ('LogisticRegression', 'LinearSVC', 'NaiveBayes',
                 'RandomForestClassifier', 'GBTClassifier', 'DecisionTreeClassifier',
                 'MultilayerPerceptronClassifier', 'OneVsRest') THEN 'known'
            ELSE 'unknown' END AS status
FROM e
UNION ALL
SELECT run_id, NULL, NULL, target_ok, 'no_classifiers'
FROM r WHERE algorithm_list IS NULL OR len(algorithm_list) = 0
