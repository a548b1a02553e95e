-- Population skewness m3 / m2^1.5 of each numeric column after filling, and its direction.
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
m AS (SELECT column_name, avg(v) AS mu FROM long GROUP BY column_name),
mom AS (
    SELECT l.column_name, avg(pow(v - mu, 2)) AS m2, avg(pow(v - mu, 3)) AS m3
    FROM long l JOIN m USING (column_name)
    GROUP BY l.column_name
),
s AS (SELECT column_name, CASE WHEN m2 = 0 THEN NULL ELSE m3 / pow(m2, 1.5) END AS skewness FROM mom)
SELECT column_name, skewness,
       CASE WHEN skewness > 1 THEN 'right' WHEN skewness < -1 THEN 'left' ELSE 'none' END AS direction
FROM s
