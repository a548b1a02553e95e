-- @with shared/assembled_passengers.sql
SELECT passenger_id, s9 AS sex_num, s8 AS embarked_num, s7 AS cabin_type_num FROM assembled
