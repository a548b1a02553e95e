-- Passengers cast by type (fractions to double, booleans to 0/1) with nulls and NaN filled.
SELECT passenger_id,
       coalesce(survived, 0) AS survived,
       coalesce(ticket_class, 0) AS ticket_class,
       coalesce(full_name, '0') AS full_name,
       coalesce(sex, '0') AS sex,
       coalesce(CASE WHEN isnan(age) THEN 0 ELSE age END, 0) AS age,
       coalesce(siblings_spouses, 0) AS siblings_spouses,
       coalesce(parents_children, 0) AS parents_children,
       coalesce(ticket, '0') AS ticket,
       coalesce(CASE WHEN isnan(fare) THEN 0 ELSE fare END, 0) AS fare,
       coalesce(cabin, '0') AS cabin,
       coalesce(cabin_type, '0') AS cabin_type,
       coalesce(embarked, '0') AS embarked,
       coalesce(user_id, 0) AS user_id,
       coalesce(user_residence, '0') AS user_residence,
       coalesce(CASE WHEN isnan(account_balance) THEN 0 ELSE account_balance END, 0) AS account_balance,
       coalesce(CAST(is_member AS INTEGER), 0) AS is_member,
       coalesce(loyalty_points, 0) AS loyalty_points,
       coalesce(CAST(onboard_credit AS DOUBLE), 0) AS onboard_credit,
       coalesce(CASE WHEN isnan(cabin_area_m2) THEN 0 ELSE CAST(cabin_area_m2 AS DOUBLE) END, 0) AS cabin_area_m2,
       booked_on, boarded_at, recorded_at,
       coalesce(remarks, '0') AS remarks
FROM passengers
