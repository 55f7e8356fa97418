SELECT period, count(*)::BIGINT AS arrivals, count(triage_ts)::BIGINT AS triaged, count(doctor_ts)::BIGINT AS seen,
       count(dta_ts)::BIGINT AS decided, count(ward_ts)::BIGINT AS on_ward, count(discharge_ts)::BIGINT AS discharged
FROM ({month_of_journeys}) GROUP BY period
