-- @with shared/assembled_passengers.sql
SELECT CAST(i - 1 AS INTEGER) AS slot,
       ['account_balance', 'age', 'fare', 'is_member', 'parents_children', 'siblings_spouses',
        'ticket_class', 'cabin_type_num', 'embarked_num', 'sex_num'][i] AS feature,
       [lo0, lo1, lo2, lo3, lo4, lo5, lo6, lo7, lo8, lo9][i] AS minimum,
       [hi0, hi1, hi2, hi3, hi4, hi5, hi6, hi7, hi8, hi9][i] AS maximum
FROM slot_bounds, range(1, 11) t(i)
