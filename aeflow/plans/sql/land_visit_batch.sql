-- Raw visit table after appending every row as one batch: event times rounded to
-- whole seconds (halves up), everything else unchanged.
SELECT patient_id,
       date_trunc('second', arrival_ts + INTERVAL 500 MILLISECOND) AS arrival_ts,
       date_trunc('second', triage_ts + INTERVAL 500 MILLISECOND) AS triage_ts,
       date_trunc('second', doctor_ts + INTERVAL 500 MILLISECOND) AS doctor_ts,
       date_trunc('second', dta_ts + INTERVAL 500 MILLISECOND) AS dta_ts,
       date_trunc('second', ward_ts + INTERVAL 500 MILLISECOND) AS ward_ts,
       date_trunc('second', discharge_ts + INTERVAL 500 MILLISECOND) AS discharge_ts,
       discharge_reason, location, ingested_ts
FROM ae_visits
