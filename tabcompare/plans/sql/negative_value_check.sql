-- Smallest value over the numeric features after filling, and whether it is negative.
WITH f AS (
    SELECT
        least(
            min(coalesce(CAST(ticket_class AS DOUBLE), 0)),
            min(coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0)),
            min(coalesce(CAST(siblings_spouses AS DOUBLE), 0)),
            min(coalesce(CAST(parents_children AS DOUBLE), 0)),
            min(coalesce(CASE WHEN isnan(fare) THEN 0 ELSE fare END, 0)),
            min(coalesce(CASE WHEN isnan(account_balance) THEN 0 ELSE account_balance END, 0)),
            min(coalesce(CAST(CAST(is_member AS INTEGER) AS DOUBLE), 0))
        ) AS global_minimum
    FROM passengers
)
SELECT global_minimum, coalesce(global_minimum < 0, false) AS has_negative FROM f
