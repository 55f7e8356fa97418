WITH k AS (SELECT patient_id || '_' || strftime(arrival_ts, '%Y%m%d%H%M%S') AS journey_key, *
           FROM ({land_visit_batch}) WHERE arrival_ts IS NOT NULL),
v AS (SELECT journey_key, count(*) AS c, min(ingested_ts) AS i0, max(ingested_ts) AS i1 FROM k
      GROUP BY journey_key, patient_id, arrival_ts, triage_ts, doctor_ts, dta_ts, ward_ts, discharge_ts, discharge_reason, location, ingested_ts)
SELECT journey_key, sum(c)::BIGINT AS row_count, count(*)::BIGINT AS versions, min(i0) AS first_ingested, max(i1) AS last_ingested
FROM v GROUP BY journey_key HAVING sum(c) > 1
