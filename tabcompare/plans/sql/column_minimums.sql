-- Minimum of each numeric feature after filling (booleans as 0/1).
WITH f AS (
    SELECT
        coalesce(CAST(ticket_class AS DOUBLE), 0) AS ticket_class,
        coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0) AS age,
        coalesce(CAST(siblings_spouses AS DOUBLE), 0) AS siblings_spouses,
        coalesce(CAST(parents_children AS DOUBLE), 0) AS parents_children,
        coalesce(CASE WHEN isnan(fare) THEN 0 ELSE fare END, 0) AS fare,
        coalesce(CASE WHEN isnan(account_balance) THEN 0 ELSE account_balance END, 0) AS account_balance,
        coalesce(CAST(CAST(is_member AS INTEGER) AS DOUBLE), 0) AS is_member
    FROM passengers
)
UNPIVOT (SELECT min(COLUMNS(*)) FROM f) ON COLUMNS(*) INTO NAME column_name VALUE minimum
