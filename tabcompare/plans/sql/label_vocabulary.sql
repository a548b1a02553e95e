-- Label values of every settings target with class index and row count.
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'passengers'),
targets AS (
    SELECT DISTINCT c.column_name AS target
    FROM run_settings s JOIN cols c ON lower(s.target_column) = lower(c.column_name)
),
long AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM passengers) ON COLUMNS(*) INTO NAME target VALUE value
),
counts AS (SELECT target, value, count(*) AS row_count FROM long JOIN targets USING (target) GROUP BY ALL)
SELECT target, value,
       CAST(row_number() OVER (PARTITION BY target ORDER BY row_count DESC, value) - 1 AS DOUBLE) AS label_index,
       row_count
FROM counts
