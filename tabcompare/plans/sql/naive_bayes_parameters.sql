-- @with shared/prepared_passengers.sql shared/naive_bayes_passengers.sql
SELECT label,
       ['account_balance', 'age', 'fare', 'is_member', 'parents_children', 'siblings_spouses',
        'ticket_class', 'cabin_type_num', 'embarked_num', 'sex_num'][j] AS feature,
       log_prior, log_theta
FROM nb
