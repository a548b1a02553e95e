-- Passengers with fractional columns truncated toward zero to 32-bit integers (NaN and
-- out-of-range values null) and booleans as 0/1.
SELECT passenger_id, survived, ticket_class, full_name, sex,
       TRY_CAST(trunc(age) AS INTEGER) AS age,
       siblings_spouses, parents_children, ticket,
       TRY_CAST(trunc(fare) AS INTEGER) AS fare,
       cabin, cabin_type, embarked, user_id, user_residence,
       TRY_CAST(trunc(account_balance) AS INTEGER) AS account_balance,
       CAST(is_member AS INTEGER) AS is_member,
       loyalty_points,
       TRY_CAST(trunc(onboard_credit) AS INTEGER) AS onboard_credit,
       TRY_CAST(trunc(CAST(cabin_area_m2 AS DOUBLE)) AS INTEGER) AS cabin_area_m2,
       booked_on, boarded_at, recorded_at, remarks
FROM passengers
