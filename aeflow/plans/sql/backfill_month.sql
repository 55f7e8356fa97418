-- The fact after June 2025 was rebuilt: that month from the latest deliveries, all else as first loaded.
WITH dim AS (SELECT ward_id, row_number() OVER (ORDER BY ward_id)::INT AS ward_key FROM ({silver_ward_snapshot})),
june AS (SELECT * FROM ({silver_journeys_upsert}) AS u(journey_key, patient_id, arrival_ts, triage_ts, doctor_ts, dta_ts, ward_ts, discharge_ts,
           reason, location, m1, m2, m3, m4, m5, breached, ward_id, occupancy)
         WHERE arrival_ts >= TIMESTAMP '2025-06-01' AND arrival_ts < TIMESTAMP '2025-07-01')
SELECT * FROM ({gold_fact_journey}) WHERE arrival_date_key // 100 <> 202506
UNION ALL
SELECT journey_key, strftime(arrival_ts, '%Y%m%d')::INT, strftime(arrival_ts, '%H%M')::INT, strftime(dta_ts, '%Y%m%d')::INT,
       strftime(dta_ts, '%H%M')::INT, strftime(discharge_ts, '%Y%m%d')::INT, strftime(discharge_ts, '%H%M')::INT,
       coalesce(ward_key, -1), m1, m2, m3, m4, m5, breached, occupancy
FROM june LEFT JOIN dim ON upper(rtrim(june.ward_id)) = dim.ward_id
