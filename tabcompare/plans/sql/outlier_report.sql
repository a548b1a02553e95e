-- @with shared/filled_numeric_passengers.sql
SELECT column_name, skewness, lower, upper, treatment
FROM treatments
WHERE column_name IN ('ticket_class', 'age', 'siblings_spouses', 'parents_children', 'fare',
                      'account_balance', 'is_member')
