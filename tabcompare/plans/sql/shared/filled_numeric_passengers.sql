-- Numeric passenger columns as double with null and NaN replaced by 0 (booleans as 0/1).
filled AS (
    SELECT passenger_id,
           coalesce(CAST(ticket_class AS DOUBLE), 0) AS ticket_class,
           coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0) AS age,
           coalesce(CAST(siblings_spouses AS DOUBLE), 0) AS siblings_spouses,
           coalesce(CAST(parents_children AS DOUBLE), 0) AS parents_children,
           coalesce(CASE WHEN isnan(fare) THEN 0 ELSE fare END, 0) AS fare,
           coalesce(CASE WHEN isnan(account_balance) THEN 0 ELSE account_balance END, 0) AS account_balance,
           coalesce(CAST(CAST(is_member AS INTEGER) AS DOUBLE), 0) AS is_member,
           coalesce(CAST(loyalty_points AS DOUBLE), 0) AS loyalty_points,
           coalesce(CAST(onboard_credit AS DOUBLE), 0) AS onboard_credit,
           coalesce(CASE WHEN isnan(cabin_area_m2) THEN 0 ELSE CAST(cabin_area_m2 AS DOUBLE) END, 0) AS cabin_area_m2
    FROM passengers
),
long AS (
    UNPIVOT (SELECT * EXCLUDE (passenger_id) FROM filled) ON COLUMNS(*) INTO NAME column_name VALUE v
),
ranked AS (
    SELECT column_name, v,
           row_number() OVER (PARTITION BY column_name ORDER BY v) AS r,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM long
),
bounds AS (
    SELECT column_name,
           max(v) FILTER (WHERE r = ceil(0.01 * n)) AS lower,
           max(v) FILTER (WHERE r = ceil(0.99 * n)) AS upper
    FROM ranked GROUP BY column_name
),
moments AS (
    SELECT l.column_name, avg(pow(l.v - m.mu, 2)) AS m2, avg(pow(l.v - m.mu, 3)) AS m3
    FROM long l JOIN (SELECT column_name, avg(v) AS mu FROM long GROUP BY column_name) m USING (column_name)
    GROUP BY l.column_name
),
report AS (
    SELECT b.column_name, CASE WHEN m2 = 0 THEN NULL ELSE m3 / pow(m2, 1.5) END AS skewness, lower, upper
    FROM bounds b JOIN moments USING (column_name)
),
treatments AS (
    SELECT *, CASE WHEN skewness > 1 AND lower > -1 THEN 'log'
                   WHEN skewness < -1 AND upper <= 709 THEN 'exp'
                   WHEN skewness > 1 OR skewness < -1 THEN 'clip'
                   ELSE 'none' END AS treatment
    FROM report
)
