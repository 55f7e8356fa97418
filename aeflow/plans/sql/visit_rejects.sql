WITH r AS ({land_visit_batch}),
k AS (SELECT patient_id || '_' || strftime(arrival_ts, '%Y%m%d%H%M%S') AS journey_key, * FROM r),
o AS (SELECT *, row_number() OVER (PARTITION BY journey_key ORDER BY ingested_ts NULLS LAST, triage_ts NULLS LAST,
             doctor_ts NULLS LAST, dta_ts NULLS LAST, ward_ts NULLS LAST, discharge_ts NULLS LAST,
             discharge_reason NULLS LAST, location NULLS LAST) AS rn
      FROM k WHERE arrival_ts IS NOT NULL),
c AS (SELECT * FROM o WHERE rn = 1)
SELECT journey_key, patient_id, ingested_ts, 'missing_arrival' AS reason FROM k WHERE arrival_ts IS NULL
UNION ALL
SELECT o.journey_key, o.patient_id, o.ingested_ts,
       CASE WHEN o.patient_id IS NOT DISTINCT FROM c.patient_id AND o.arrival_ts IS NOT DISTINCT FROM c.arrival_ts
             AND o.triage_ts IS NOT DISTINCT FROM c.triage_ts AND o.doctor_ts IS NOT DISTINCT FROM c.doctor_ts
             AND o.dta_ts IS NOT DISTINCT FROM c.dta_ts AND o.ward_ts IS NOT DISTINCT FROM c.ward_ts
             AND o.discharge_ts IS NOT DISTINCT FROM c.discharge_ts AND o.discharge_reason IS NOT DISTINCT FROM c.discharge_reason
             AND o.location IS NOT DISTINCT FROM c.location AND o.ingested_ts IS NOT DISTINCT FROM c.ingested_ts
            THEN 'repeat' ELSE 'superseded' END
FROM o JOIN c USING (journey_key) WHERE o.rn > 1
