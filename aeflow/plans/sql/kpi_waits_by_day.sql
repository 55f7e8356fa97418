SELECT arrival_date_key, count(*)::BIGINT AS visits, count(mins_total)::BIGINT AS completed,
       sum(breached_4h)::BIGINT AS breaches, sum(breached_4h) / nullif(count(mins_total), 0) AS breach_rate,
       avg(mins_arrival_to_triage) AS mean_arrival_to_triage, avg(mins_triage_to_doctor) AS mean_triage_to_doctor,
       avg(mins_doctor_to_dta) AS mean_doctor_to_dta, avg(mins_dta_to_ward) AS mean_dta_to_ward, avg(mins_total) AS mean_total
FROM ({gold_fact_journey}) GROUP BY arrival_date_key
