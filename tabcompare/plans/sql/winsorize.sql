-- @with shared/filled_numeric_passengers.sql
, b AS (
    SELECT
           max(lower) FILTER (WHERE column_name = 'ticket_class') AS ticket_class_lo, max(upper) FILTER (WHERE column_name = 'ticket_class') AS ticket_class_hi,
           max(lower) FILTER (WHERE column_name = 'age') AS age_lo, max(upper) FILTER (WHERE column_name = 'age') AS age_hi,
           max(lower) FILTER (WHERE column_name = 'siblings_spouses') AS siblings_spouses_lo, max(upper) FILTER (WHERE column_name = 'siblings_spouses') AS siblings_spouses_hi,
           max(lower) FILTER (WHERE column_name = 'parents_children') AS parents_children_lo, max(upper) FILTER (WHERE column_name = 'parents_children') AS parents_children_hi,
           max(lower) FILTER (WHERE column_name = 'fare') AS fare_lo, max(upper) FILTER (WHERE column_name = 'fare') AS fare_hi,
           max(lower) FILTER (WHERE column_name = 'account_balance') AS account_balance_lo, max(upper) FILTER (WHERE column_name = 'account_balance') AS account_balance_hi,
           max(lower) FILTER (WHERE column_name = 'loyalty_points') AS loyalty_points_lo, max(upper) FILTER (WHERE column_name = 'loyalty_points') AS loyalty_points_hi,
           max(lower) FILTER (WHERE column_name = 'onboard_credit') AS onboard_credit_lo, max(upper) FILTER (WHERE column_name = 'onboard_credit') AS onboard_credit_hi,
           max(lower) FILTER (WHERE column_name = 'cabin_area_m2') AS cabin_area_m2_lo, max(upper) FILTER (WHERE column_name = 'cabin_area_m2') AS cabin_area_m2_hi
    FROM bounds
)
SELECT f.passenger_id,
       least(greatest(f.ticket_class, b.ticket_class_lo), b.ticket_class_hi) AS ticket_class,
       least(greatest(f.age, b.age_lo), b.age_hi) AS age,
       least(greatest(f.siblings_spouses, b.siblings_spouses_lo), b.siblings_spouses_hi) AS siblings_spouses,
       least(greatest(f.parents_children, b.parents_children_lo), b.parents_children_hi) AS parents_children,
       least(greatest(f.fare, b.fare_lo), b.fare_hi) AS fare,
       least(greatest(f.account_balance, b.account_balance_lo), b.account_balance_hi) AS account_balance,
       least(greatest(f.loyalty_points, b.loyalty_points_lo), b.loyalty_points_hi) AS loyalty_points,
       least(greatest(f.onboard_credit, b.onboard_credit_lo), b.onboard_credit_hi) AS onboard_credit,
       least(greatest(f.cabin_area_m2, b.cabin_area_m2_lo), b.cabin_area_m2_hi) AS cabin_area_m2
FROM filled f, b
