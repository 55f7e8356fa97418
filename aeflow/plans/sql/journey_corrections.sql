WITH k AS (SELECT patient_id || '_' || strftime(arrival_ts, '%Y%m%d%H%M%S') AS journey_key, *
           FROM ({land_visit_batch}) WHERE arrival_ts IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY journey_key ORDER BY ingested_ts NULLS LAST, triage_ts NULLS LAST,
             doctor_ts NULLS LAST, dta_ts NULLS LAST, ward_ts NULLS LAST, discharge_ts NULLS LAST,
             discharge_reason NULLS LAST, location NULLS LAST) AS rf,
             row_number() OVER (PARTITION BY journey_key ORDER BY ingested_ts DESC NULLS LAST, triage_ts NULLS LAST,
             doctor_ts NULLS LAST, dta_ts NULLS LAST, ward_ts NULLS LAST, discharge_ts NULLS LAST,
             discharge_reason NULLS LAST, location NULLS LAST) AS rl FROM k),
f AS (SELECT * FROM o WHERE rf = 1), l AS (SELECT * FROM o WHERE rl = 1),
v AS (SELECT journey_key, count(*)::BIGINT AS versions FROM (SELECT DISTINCT * FROM k) GROUP BY 1)
SELECT f.journey_key, v.versions, f.discharge_ts AS first_discharge_ts, l.discharge_ts AS latest_discharge_ts,
       f.discharge_reason AS first_reason, l.discharge_reason AS latest_reason
FROM f JOIN l USING (journey_key) JOIN v USING (journey_key)
WHERE f.arrival_ts IS DISTINCT FROM l.arrival_ts OR f.triage_ts IS DISTINCT FROM l.triage_ts
   OR f.doctor_ts IS DISTINCT FROM l.doctor_ts OR f.dta_ts IS DISTINCT FROM l.dta_ts OR f.ward_ts IS DISTINCT FROM l.ward_ts
   OR f.discharge_ts IS DISTINCT FROM l.discharge_ts OR f.discharge_reason IS DISTINCT FROM l.discharge_reason
   OR f.location IS DISTINCT FROM l.location
