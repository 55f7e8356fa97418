WITH j AS ({silver_journeys}), s AS ({silver_ward_snapshot}), m AS ({silver_provider_months}), dw AS ({gold_dim_ward}),
dorg AS ({gold_dim_organisation}), fj AS ({gold_fact_journey}), fp AS ({gold_fact_provider_month})
SELECT 'raw_visits' AS table_name, 'patient_id' AS column_name, (SELECT count(*) FROM ae_visits WHERE patient_id IS NULL)::BIGINT AS null_count
UNION ALL SELECT 'raw_census', 'ward_id', (SELECT count(*) FROM ward_census WHERE ward_id IS NULL)
UNION ALL SELECT 'clean_journeys', 'journey_key', (SELECT count(*) FROM j WHERE journey_key IS NULL)
UNION ALL SELECT 'ward_snapshot', 'ward_id', (SELECT count(*) FROM s WHERE ward_id IS NULL)
UNION ALL SELECT 'clean_provider_months', 'period', (SELECT count(*) FROM m WHERE period IS NULL)
UNION ALL SELECT 'clean_provider_months', 'org_code', (SELECT count(*) FROM m WHERE org_code IS NULL)
UNION ALL SELECT 'dim_ward', 'ward_key', (SELECT count(*) FROM dw WHERE ward_key IS NULL)
UNION ALL SELECT 'dim_ward', 'ward_id', (SELECT count(*) FROM dw WHERE ward_id IS NULL)
UNION ALL SELECT 'dim_organisation', 'org_key', (SELECT count(*) FROM dorg WHERE org_key IS NULL)
UNION ALL SELECT 'dim_organisation', 'org_code', (SELECT count(*) FROM dorg WHERE org_code IS NULL)
UNION ALL SELECT 'fact_journey', 'journey_key', (SELECT count(*) FROM fj WHERE journey_key IS NULL)
UNION ALL SELECT 'fact_journey', 'arrival_date_key', (SELECT count(*) FROM fj WHERE arrival_date_key IS NULL)
UNION ALL SELECT 'fact_journey', 'arrival_time_key', (SELECT count(*) FROM fj WHERE arrival_time_key IS NULL)
UNION ALL SELECT 'fact_journey', 'ward_key', (SELECT count(*) FROM fj WHERE ward_key IS NULL)
UNION ALL SELECT 'fact_provider_month', 'fact_key', (SELECT count(*) FROM fp WHERE fact_key IS NULL)
UNION ALL SELECT 'fact_provider_month', 'date_key', (SELECT count(*) FROM fp WHERE date_key IS NULL)
UNION ALL SELECT 'fact_provider_month', 'org_key', (SELECT count(*) FROM fp WHERE org_key IS NULL)
