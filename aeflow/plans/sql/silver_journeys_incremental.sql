-- Rows the second load adds: full-load journeys whose key no row ingested before the cut-over carries.
WITH first_keys AS (SELECT DISTINCT patient_id || '_' || strftime(date_trunc('second', arrival_ts + INTERVAL 500 MILLISECOND), '%Y%m%d%H%M%S') AS journey_key
                    FROM ae_visits WHERE arrival_ts IS NOT NULL AND ingested_ts < TIMESTAMP '2025-07-01 00:00:00')
SELECT * FROM ({silver_journeys}) j WHERE j.journey_key NOT IN (SELECT journey_key FROM first_keys)
