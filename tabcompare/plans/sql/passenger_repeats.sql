-- Rows, distinct passenger ids, rows that copy an earlier (id, recorded_at) row, and ids recorded more than once.
WITH v AS (SELECT passenger_id, recorded_at, count(*) AS n FROM passengers GROUP BY ALL),
k AS (SELECT passenger_id, sum(n) AS n, count(*) AS versions FROM v GROUP BY passenger_id)
SELECT CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_keys,
       CAST(sum(n) - sum(versions) AS BIGINT) AS copy_rows,
       count(*) FILTER (WHERE versions > 1) AS rerecorded_keys
FROM k
