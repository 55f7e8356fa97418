SELECT journey_key, mins_arrival_to_triage, mins_triage_to_doctor, mins_doctor_to_dta, mins_dta_to_ward,
       CASE WHEN mins_arrival_to_triage < 0 THEN 'arrival_to_triage' WHEN mins_triage_to_doctor < 0 THEN 'triage_to_doctor'
            WHEN mins_doctor_to_dta < 0 THEN 'doctor_to_dta' ELSE 'dta_to_ward' END AS first_negative
FROM ({silver_journeys})
WHERE mins_arrival_to_triage < 0 OR mins_triage_to_doctor < 0 OR mins_doctor_to_dta < 0 OR mins_dta_to_ward < 0
