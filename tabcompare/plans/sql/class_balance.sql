-- Count, share and majority flag of each survival label value.
WITH c AS (SELECT survived, count(*) AS row_count FROM passengers WHERE survived IS NOT NULL GROUP BY survived)
SELECT survived, row_count,
       row_count / sum(row_count) OVER () AS share,
       row_number() OVER (ORDER BY row_count DESC, survived) = 1 AS is_majority
FROM c
