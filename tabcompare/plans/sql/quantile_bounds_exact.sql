-- Exact ceil(0.01 n)-th and ceil(0.99 n)-th smallest value of each numeric column after filling.
WITH f AS (
    SELECT
        coalesce(CAST(ticket_class AS DOUBLE), 0) AS ticket_class,
        coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0) AS age,
        coalesce(CAST(siblings_spouses AS DOUBLE), 0) AS siblings_spouses,
        coalesce(CAST(parents_children AS DOUBLE), 0) AS parents_children,
        coalesce(CASE WHEN isnan(fare) THEN 0 ELSE fare END, 0) AS fare,
        coalesce(CASE WHEN isnan(account_balance) THEN 0 ELSE account_balance END, 0) AS account_balance,
        coalesce(CAST(loyalty_points AS DOUBLE), 0) AS loyalty_points,
        coalesce(CAST(onboard_credit AS DOUBLE), 0) AS onboard_credit,
        coalesce(CASE WHEN isnan(cabin_area_m2) THEN 0 ELSE CAST(cabin_area_m2 AS DOUBLE) END, 0) AS cabin_area_m2
    FROM passengers
),
long AS (UNPIVOT f ON COLUMNS(*) INTO NAME column_name VALUE v),
ranked AS (
    SELECT column_name, v,
           row_number() OVER (PARTITION BY column_name ORDER BY v) AS r,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM long
)
SELECT column_name,
       max(v) FILTER (WHERE r = ceil(0.01 * n)) AS lower,
       max(v) FILTER (WHERE r = ceil(0.99 * n)) AS upper
FROM ranked
GROUP BY column_name
