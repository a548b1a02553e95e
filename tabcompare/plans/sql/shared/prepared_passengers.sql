-- Labelled passengers prepared for training: keyed hash split, label index over
-- all kept rows, category indexes and min-max bounds from training rows only,
-- an unseen category indexed after the known ones, scaled values clamped to [0, 1].
kept AS (
    SELECT passenger_id, survived,
           CASE WHEN ('0x' || substr(md5('42:' || passenger_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
                THEN 'train' ELSE 'test' END AS split,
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
    WHERE survived IS NOT NULL
),
labels AS (
    SELECT survived,
           CAST(row_number() OVER (ORDER BY count(*) DESC, survived::VARCHAR) - 1 AS DOUBLE) AS label
    FROM kept GROUP BY survived
),
v7 AS (SELECT c7 AS v, row_number() OVER (ORDER BY count(*) DESC, c7) - 1 AS idx FROM kept WHERE split = 'train' GROUP BY c7),
v8 AS (SELECT c8 AS v, row_number() OVER (ORDER BY count(*) DESC, c8) - 1 AS idx FROM kept WHERE split = 'train' GROUP BY c8),
v9 AS (SELECT c9 AS v, row_number() OVER (ORDER BY count(*) DESC, c9) - 1 AS idx FROM kept WHERE split = 'train' GROUP BY c9),
indexed AS (
    SELECT k.passenger_id, k.split, l.label, k.s0, k.s1, k.s2, k.s3, k.s4, k.s5, k.s6,
           CAST(coalesce(v7.idx, (SELECT count(*) FROM v7)) AS DOUBLE) AS s7,
           CAST(coalesce(v8.idx, (SELECT count(*) FROM v8)) AS DOUBLE) AS s8,
           CAST(coalesce(v9.idx, (SELECT count(*) FROM v9)) AS DOUBLE) AS s9
    FROM kept k
    JOIN labels l USING (survived)
    LEFT JOIN v7 ON k.c7 = v7.v
    LEFT JOIN v8 ON k.c8 = v8.v
    LEFT JOIN v9 ON k.c9 = v9.v
),
bounds AS (
    SELECT min(s0) AS lo0, max(s0) AS hi0, min(s1) AS lo1, max(s1) AS hi1, min(s2) AS lo2, max(s2) AS hi2,
           min(s3) AS lo3, max(s3) AS hi3, min(s4) AS lo4, max(s4) AS hi4, min(s5) AS lo5, max(s5) AS hi5,
           min(s6) AS lo6, max(s6) AS hi6, min(s7) AS lo7, max(s7) AS hi7, min(s8) AS lo8, max(s8) AS hi8,
           min(s9) AS lo9, max(s9) AS hi9
    FROM indexed WHERE split = 'train'
),
prepared AS (
    SELECT passenger_id, split, label, [
        CASE WHEN hi0 = lo0 THEN 0.5 ELSE greatest(0.0, least(1.0, (s0 - lo0) / (hi0 - lo0))) END,
        CASE WHEN hi1 = lo1 THEN 0.5 ELSE greatest(0.0, least(1.0, (s1 - lo1) / (hi1 - lo1))) END,
        CASE WHEN hi2 = lo2 THEN 0.5 ELSE greatest(0.0, least(1.0, (s2 - lo2) / (hi2 - lo2))) END,
        CASE WHEN hi3 = lo3 THEN 0.5 ELSE greatest(0.0, least(1.0, (s3 - lo3) / (hi3 - lo3))) END,
        CASE WHEN hi4 = lo4 THEN 0.5 ELSE greatest(0.0, least(1.0, (s4 - lo4) / (hi4 - lo4))) END,
        CASE WHEN hi5 = lo5 THEN 0.5 ELSE greatest(0.0, least(1.0, (s5 - lo5) / (hi5 - lo5))) END,
        CASE WHEN hi6 = lo6 THEN 0.5 ELSE greatest(0.0, least(1.0, (s6 - lo6) / (hi6 - lo6))) END,
        CASE WHEN hi7 = lo7 THEN 0.5 ELSE greatest(0.0, least(1.0, (s7 - lo7) / (hi7 - lo7))) END,
        CASE WHEN hi8 = lo8 THEN 0.5 ELSE greatest(0.0, least(1.0, (s8 - lo8) / (hi8 - lo8))) END,
        CASE WHEN hi9 = lo9 THEN 0.5 ELSE greatest(0.0, least(1.0, (s9 - lo9) / (hi9 - lo9))) END
    ] AS features
    FROM indexed, bounds
)
