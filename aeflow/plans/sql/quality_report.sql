WITH j AS ({silver_journeys}), s AS ({silver_ward_snapshot}), f AS ({gold_fact_journey}), d AS ({dim_date})
SELECT * , violations = 0 AS passed FROM (
SELECT 'silver' AS layer, 'negative_waits' AS check_name,
       (SELECT count(*) FROM j WHERE least(mins_arrival_to_triage, mins_triage_to_doctor, mins_doctor_to_dta, mins_dta_to_ward) < 0)::BIGINT AS violations
UNION ALL SELECT 'silver', 'occupancy_bounds', (SELECT count(*) FROM s WHERE occupancy_pct < 0 OR occupancy_pct > 100)
UNION ALL SELECT 'silver', 'null_journey_key', (SELECT count(*) FROM j WHERE journey_key IS NULL)
UNION ALL SELECT 'gold', 'null_foreign_keys', (SELECT count(*) FROM f WHERE arrival_date_key IS NULL OR arrival_time_key IS NULL OR ward_key IS NULL)
UNION ALL SELECT 'gold', 'orphan_arrival_dates', (SELECT count(*) FROM f WHERE arrival_date_key IS NULL OR arrival_date_key NOT IN (SELECT date_key FROM d))
UNION ALL SELECT 'gold', 'duplicate_date_keys', (SELECT count(*) FROM (SELECT date_key FROM d GROUP BY 1 HAVING count(*) > 1))
)
