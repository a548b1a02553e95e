-- @with shared/filled_numeric_passengers.sql
, t AS (
    SELECT
           max(treatment) FILTER (WHERE column_name = 'ticket_class') AS ticket_class_how, max(lower) FILTER (WHERE column_name = 'ticket_class') AS ticket_class_lo, max(upper) FILTER (WHERE column_name = 'ticket_class') AS ticket_class_hi,
           max(treatment) FILTER (WHERE column_name = 'age') AS age_how, max(lower) FILTER (WHERE column_name = 'age') AS age_lo, max(upper) FILTER (WHERE column_name = 'age') AS age_hi,
           max(treatment) FILTER (WHERE column_name = 'siblings_spouses') AS siblings_spouses_how, max(lower) FILTER (WHERE column_name = 'siblings_spouses') AS siblings_spouses_lo, max(upper) FILTER (WHERE column_name = 'siblings_spouses') AS siblings_spouses_hi,
           max(treatment) FILTER (WHERE column_name = 'parents_children') AS parents_children_how, max(lower) FILTER (WHERE column_name = 'parents_children') AS parents_children_lo, max(upper) FILTER (WHERE column_name = 'parents_children') AS parents_children_hi,
           max(treatment) FILTER (WHERE column_name = 'fare') AS fare_how, max(lower) FILTER (WHERE column_name = 'fare') AS fare_lo, max(upper) FILTER (WHERE column_name = 'fare') AS fare_hi,
           max(treatment) FILTER (WHERE column_name = 'account_balance') AS account_balance_how, max(lower) FILTER (WHERE column_name = 'account_balance') AS account_balance_lo, max(upper) FILTER (WHERE column_name = 'account_balance') AS account_balance_hi,
           max(treatment) FILTER (WHERE column_name = 'is_member') AS is_member_how, max(lower) FILTER (WHERE column_name = 'is_member') AS is_member_lo, max(upper) FILTER (WHERE column_name = 'is_member') AS is_member_hi
    FROM treatments
)
SELECT f.passenger_id,
       CASE t.ticket_class_how WHEN 'log' THEN ln(least(greatest(f.ticket_class, t.ticket_class_lo), t.ticket_class_hi) + 1) WHEN 'exp' THEN exp(least(greatest(f.ticket_class, t.ticket_class_lo), t.ticket_class_hi))
            WHEN 'clip' THEN least(greatest(f.ticket_class, t.ticket_class_lo), t.ticket_class_hi) ELSE f.ticket_class END AS ticket_class,
       CASE t.age_how WHEN 'log' THEN ln(least(greatest(f.age, t.age_lo), t.age_hi) + 1) WHEN 'exp' THEN exp(least(greatest(f.age, t.age_lo), t.age_hi))
            WHEN 'clip' THEN least(greatest(f.age, t.age_lo), t.age_hi) ELSE f.age END AS age,
       CASE t.siblings_spouses_how WHEN 'log' THEN ln(least(greatest(f.siblings_spouses, t.siblings_spouses_lo), t.siblings_spouses_hi) + 1) WHEN 'exp' THEN exp(least(greatest(f.siblings_spouses, t.siblings_spouses_lo), t.siblings_spouses_hi))
            WHEN 'clip' THEN least(greatest(f.siblings_spouses, t.siblings_spouses_lo), t.siblings_spouses_hi) ELSE f.siblings_spouses END AS siblings_spouses,
       CASE t.parents_children_how WHEN 'log' THEN ln(least(greatest(f.parents_children, t.parents_children_lo), t.parents_children_hi) + 1) WHEN 'exp' THEN exp(least(greatest(f.parents_children, t.parents_children_lo), t.parents_children_hi))
            WHEN 'clip' THEN least(greatest(f.parents_children, t.parents_children_lo), t.parents_children_hi) ELSE f.parents_children END AS parents_children,
       CASE t.fare_how WHEN 'log' THEN ln(least(greatest(f.fare, t.fare_lo), t.fare_hi) + 1) WHEN 'exp' THEN exp(least(greatest(f.fare, t.fare_lo), t.fare_hi))
            WHEN 'clip' THEN least(greatest(f.fare, t.fare_lo), t.fare_hi) ELSE f.fare END AS fare,
       CASE t.account_balance_how WHEN 'log' THEN ln(least(greatest(f.account_balance, t.account_balance_lo), t.account_balance_hi) + 1) WHEN 'exp' THEN exp(least(greatest(f.account_balance, t.account_balance_lo), t.account_balance_hi))
            WHEN 'clip' THEN least(greatest(f.account_balance, t.account_balance_lo), t.account_balance_hi) ELSE f.account_balance END AS account_balance,
       CASE t.is_member_how WHEN 'log' THEN ln(least(greatest(f.is_member, t.is_member_lo), t.is_member_hi) + 1) WHEN 'exp' THEN exp(least(greatest(f.is_member, t.is_member_lo), t.is_member_hi))
            WHEN 'clip' THEN least(greatest(f.is_member, t.is_member_lo), t.is_member_hi) ELSE f.is_member END AS is_member
FROM filled f, t
