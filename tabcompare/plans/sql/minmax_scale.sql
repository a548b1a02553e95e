-- @with shared/assembled_passengers.sql
SELECT passenger_id, [
    CASE WHEN hi0 = lo0 THEN 0.5 ELSE (s0 - lo0) / (hi0 - lo0) END,
    CASE WHEN hi1 = lo1 THEN 0.5 ELSE (s1 - lo1) / (hi1 - lo1) END,
    CASE WHEN hi2 = lo2 THEN 0.5 ELSE (s2 - lo2) / (hi2 - lo2) END,
    CASE WHEN hi3 = lo3 THEN 0.5 ELSE (s3 - lo3) / (hi3 - lo3) END,
    CASE WHEN hi4 = lo4 THEN 0.5 ELSE (s4 - lo4) / (hi4 - lo4) END,
    CASE WHEN hi5 = lo5 THEN 0.5 ELSE (s5 - lo5) / (hi5 - lo5) END,
    CASE WHEN hi6 = lo6 THEN 0.5 ELSE (s6 - lo6) / (hi6 - lo6) END,
    CASE WHEN hi7 = lo7 THEN 0.5 ELSE (s7 - lo7) / (hi7 - lo7) END,
    CASE WHEN hi8 = lo8 THEN 0.5 ELSE (s8 - lo8) / (hi8 - lo8) END,
    CASE WHEN hi9 = lo9 THEN 0.5 ELSE (s9 - lo9) / (hi9 - lo9) END
] AS features
FROM assembled, slot_bounds
