-- @with shared/prepared_passengers.sql
SELECT passenger_id, split, label, features FROM prepared
