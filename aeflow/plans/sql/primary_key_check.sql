WITH t AS (
  SELECT 'clean_journeys' AS table_name, 'journey_key' AS key_column, journey_key::VARCHAR AS k FROM ({silver_journeys})
  UNION ALL SELECT 'ward_snapshot', 'ward_id', ward_id FROM ({silver_ward_snapshot})
  UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR FROM ({dim_date})
  UNION ALL SELECT 'dim_time', 'time_key', time_key::VARCHAR FROM ({dim_time})
  UNION ALL SELECT 'dim_ward', 'ward_key', ward_key::VARCHAR FROM ({gold_dim_ward})
  UNION ALL SELECT 'fact_journey', 'journey_key', journey_key FROM ({gold_fact_journey})
  UNION ALL SELECT 'dim_organisation', 'org_key', org_key::VARCHAR FROM ({gold_dim_organisation})
  UNION ALL SELECT 'fact_provider_month', 'fact_key', fact_key::VARCHAR FROM ({gold_fact_provider_month})
),
g AS (SELECT table_name, key_column, k, count(*) AS n FROM t GROUP BY ALL)
SELECT table_name, key_column, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1)::BIGINT AS duplicate_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AND count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM g GROUP BY 1, 2
