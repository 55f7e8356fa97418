-- Traits and waits of the journeys whose traits at least five patients share, without references.
WITH j AS (SELECT patient_id, date_trunc('month', arrival_ts)::DATE AS period,
                  CASE WHEN hour(arrival_ts) < 6 THEN 'Night' WHEN hour(arrival_ts) < 12 THEN 'Morning' WHEN hour(arrival_ts) < 18 THEN 'Afternoon' ELSE 'Evening' END AS band,
                  upper(rtrim(discharge_reason)) AS outcome, upper(rtrim(ward_id)) AS ward, mins_arrival_to_triage, mins_triage_to_doctor,
                  mins_doctor_to_dta, mins_dta_to_ward, mins_total, breached_4h FROM ({silver_journeys})),
a AS (SELECT period, band, outcome, ward FROM j GROUP BY ALL HAVING count(DISTINCT patient_id) >= 5),
k AS (SELECT j.* EXCLUDE (ward), a.ward FROM j LEFT JOIN a ON (j.period, j.band) = (a.period, a.band)
      AND j.outcome IS NOT DISTINCT FROM a.outcome AND j.ward IS NOT DISTINCT FROM a.ward),
b AS (SELECT period, band, outcome, ward FROM k GROUP BY ALL HAVING count(DISTINCT patient_id) >= 5)
SELECT k.period, k.band, k.outcome, k.ward, k.mins_arrival_to_triage, k.mins_triage_to_doctor, k.mins_doctor_to_dta, k.mins_dta_to_ward, k.mins_total, k.breached_4h
FROM k JOIN b ON (k.period, k.band) = (b.period, b.band) AND k.outcome IS NOT DISTINCT FROM b.outcome AND k.ward IS NOT DISTINCT FROM b.ward
