WITH a AS (SELECT max(ingested_ts) AS as_of FROM ae_visits)
SELECT journey_key, patient_id, arrival_ts, discharge_reason,
       epoch_us(a.as_of - arrival_ts) / 3600000000.0 AS hours_open
FROM ({silver_journeys}), a
WHERE discharge_ts IS NULL AND epoch_us(a.as_of - arrival_ts) > 24 * 3600000000
