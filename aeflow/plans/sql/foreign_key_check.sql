WITH fj AS ({gold_fact_journey}), fp AS ({gold_fact_provider_month}), dd AS ({dim_date}), dt AS ({dim_time}),
dw AS ({gold_dim_ward}), dorg AS ({gold_dim_organisation})
SELECT 'fact_journey.arrival_date_key' AS reference,
       (SELECT count(*) FROM fj WHERE arrival_date_key IS NULL OR arrival_date_key NOT IN (SELECT date_key FROM dd))::BIGINT AS orphans
UNION ALL SELECT 'fact_journey.arrival_time_key', (SELECT count(*) FROM fj WHERE arrival_time_key IS NULL OR arrival_time_key NOT IN (SELECT time_key FROM dt))
UNION ALL SELECT 'fact_journey.ward_key', (SELECT count(*) FROM fj WHERE ward_key IS NULL OR ward_key NOT IN (SELECT ward_key FROM dw))
UNION ALL SELECT 'fact_provider_month.date_key', (SELECT count(*) FROM fp WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dd))
UNION ALL SELECT 'fact_provider_month.org_key', (SELECT count(*) FROM fp WHERE org_key IS NULL OR org_key NOT IN (SELECT org_key FROM dorg))
