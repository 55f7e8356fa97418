SELECT period, count(DISTINCT patient_id)::BIGINT AS patients, count(*)::BIGINT AS journeys,
       count(*) / count(DISTINCT patient_id) AS journeys_per_patient
FROM ({month_of_journeys}) GROUP BY period
