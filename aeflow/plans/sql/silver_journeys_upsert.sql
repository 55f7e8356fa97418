WITH snap AS ({silver_ward_snapshot}),
r AS ({land_visit_batch}),
k AS (SELECT patient_id || '_' || strftime(arrival_ts, '%Y%m%d%H%M%S') AS journey_key, * FROM r WHERE arrival_ts IS NOT NULL),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY journey_key ORDER BY ingested_ts DESC NULLS LAST, triage_ts NULLS LAST,
             doctor_ts NULLS LAST, dta_ts NULLS LAST, ward_ts NULLS LAST, discharge_ts NULLS LAST,
             discharge_reason NULLS LAST, location NULLS LAST) AS rn FROM k) WHERE rn = 1)
SELECT c.journey_key, c.patient_id, c.arrival_ts, c.triage_ts, c.doctor_ts, c.dta_ts, c.ward_ts, c.discharge_ts,
       c.discharge_reason, c.location,
       date_diff('minute', c.arrival_ts, c.triage_ts)::INT, date_diff('minute', c.triage_ts, c.doctor_ts)::INT,
       date_diff('minute', c.doctor_ts, c.dta_ts)::INT, date_diff('minute', c.dta_ts, c.ward_ts)::INT,
       date_diff('minute', c.arrival_ts, c.discharge_ts)::INT,
       CASE WHEN date_diff('minute', c.arrival_ts, c.discharge_ts) > 240 THEN 1 ELSE 0 END,
       CASE WHEN upper(rtrim(c.discharge_reason)) = 'ADMITTED' THEN regexp_replace(c.location, 'Ward-', 'W', 'gi') END,
       s.occupancy_pct
FROM c LEFT JOIN snap s ON upper(rtrim(regexp_replace(c.location, 'Ward-', 'W', 'gi'))) = s.ward_id
