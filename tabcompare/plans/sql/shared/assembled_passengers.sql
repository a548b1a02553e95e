-- Every passenger row cleaned and indexed over all rows, slots in vector order.
allrows AS (
    SELECT passenger_id,
           coalesce(CASE WHEN isnan(account_balance) THEN 0 ELSE account_balance END, 0) AS s0,
           coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0) AS s1,
           coalesce(CASE WHEN isnan(fare) THEN 0 ELSE fare END, 0) AS s2,
           coalesce(CAST(CAST(is_member AS INTEGER) AS DOUBLE), 0) AS s3,
           coalesce(CAST(parents_children AS DOUBLE), 0) AS s4,
           coalesce(CAST(siblings_spouses AS DOUBLE), 0) AS s5,
           coalesce(CAST(ticket_class AS DOUBLE), 0) AS s6,
           coalesce(cabin_type, '0') AS c7,
           coalesce(embarked, '0') AS c8,
           coalesce(sex, '0') AS c9
    FROM passengers
),
a7 AS (SELECT c7 AS v, row_number() OVER (ORDER BY count(*) DESC, c7) - 1 AS idx FROM allrows GROUP BY c7),
a8 AS (SELECT c8 AS v, row_number() OVER (ORDER BY count(*) DESC, c8) - 1 AS idx FROM allrows GROUP BY c8),
a9 AS (SELECT c9 AS v, row_number() OVER (ORDER BY count(*) DESC, c9) - 1 AS idx FROM allrows GROUP BY c9),
assembled AS (
    SELECT r.passenger_id, r.s0, r.s1, r.s2, r.s3, r.s4, r.s5, r.s6,
           CAST(a7.idx AS DOUBLE) AS s7, CAST(a8.idx AS DOUBLE) AS s8, CAST(a9.idx AS DOUBLE) AS s9
    FROM allrows r JOIN a7 ON r.c7 = a7.v JOIN a8 ON r.c8 = a8.v JOIN a9 ON r.c9 = a9.v
),
slot_bounds AS (
    SELECT min(s0) AS lo0, max(s0) AS hi0, min(s1) AS lo1, max(s1) AS hi1, min(s2) AS lo2, max(s2) AS hi2,
           min(s3) AS lo3, max(s3) AS hi3, min(s4) AS lo4, max(s4) AS hi4, min(s5) AS lo5, max(s5) AS hi5,
           min(s6) AS lo6, max(s6) AS hi6, min(s7) AS lo7, max(s7) AS hi7, min(s8) AS lo8, max(s8) AS hi8,
           min(s9) AS lo9, max(s9) AS hi9
    FROM assembled
)
