-- Clean journeys of one load into an empty table: rounded times, first delivery per
-- key, minute-boundary waits, breach flag, admitting ward and snapshot occupancy.
WITH snap AS ({silver_ward_snapshot}),
r AS (
  SELECT patient_id,
         date_trunc('second', arrival_ts + INTERVAL 500 MILLISECOND) AS arrival_ts,
         date_trunc('second', triage_ts + INTERVAL 500 MILLISECOND) AS triage_ts,
         date_trunc('second', doctor_ts + INTERVAL 500 MILLISECOND) AS doctor_ts,
         date_trunc('second', dta_ts + INTERVAL 500 MILLISECOND) AS dta_ts,
         date_trunc('second', ward_ts + INTERVAL 500 MILLISECOND) AS ward_ts,
         date_trunc('second', discharge_ts + INTERVAL 500 MILLISECOND) AS discharge_ts,
         discharge_reason, location, ingested_ts
  FROM ae_visits WHERE arrival_ts IS NOT NULL AND patient_id IS NOT NULL
),
k AS (SELECT patient_id || '_' || strftime(arrival_ts, '%Y%m%d%H%M%S') AS journey_key, * FROM r),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY journey_key ORDER BY ingested_ts NULLS LAST, triage_ts NULLS LAST,
           doctor_ts NULLS LAST, dta_ts NULLS LAST, ward_ts NULLS LAST, discharge_ts NULLS LAST,
           discharge_reason NULLS LAST, location NULLS LAST) AS rn
    FROM k) WHERE rn = 1
)
SELECT c.journey_key, c.patient_id, c.arrival_ts, c.triage_ts, c.doctor_ts, c.dta_ts, c.ward_ts, c.discharge_ts,
       c.discharge_reason, c.location,
       date_diff('minute', c.arrival_ts, c.triage_ts)::INT AS mins_arrival_to_triage,
       date_diff('minute', c.triage_ts, c.doctor_ts)::INT AS mins_triage_to_doctor,
       date_diff('minute', c.doctor_ts, c.dta_ts)::INT AS mins_doctor_to_dta,
       date_diff('minute', c.dta_ts, c.ward_ts)::INT AS mins_dta_to_ward,
       date_diff('minute', c.arrival_ts, c.discharge_ts)::INT AS mins_total,
       CASE WHEN date_diff('minute', c.arrival_ts, c.discharge_ts) > 240 THEN 1 ELSE 0 END AS breached_4h,
       CASE WHEN upper(rtrim(c.discharge_reason)) = 'ADMITTED' THEN regexp_replace(c.location, 'Ward-', 'W', 'gi') END AS ward_id,
       s.occupancy_pct
FROM c LEFT JOIN snap s ON upper(rtrim(regexp_replace(c.location, 'Ward-', 'W', 'gi'))) = s.ward_id
