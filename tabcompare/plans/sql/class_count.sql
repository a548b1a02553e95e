-- Distinct non-null text values of every passengers column named as a settings target.
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'passengers'),
targets AS (
    SELECT DISTINCT c.column_name AS target
    FROM run_settings s JOIN cols c ON lower(s.target_column) = lower(c.column_name)
),
long AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM passengers) ON COLUMNS(*) INTO NAME target VALUE value
)
SELECT target, count(DISTINCT value) AS n_classes
FROM long JOIN targets USING (target)
GROUP BY target
