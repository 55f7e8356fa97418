WITH p AS (SELECT patient_id, arrival_ts, date_trunc('month', arrival_ts)::DATE AS period,
                  lag(arrival_ts) OVER (PARTITION BY patient_id ORDER BY arrival_ts) AS prev
           FROM ({silver_journeys}))
SELECT period, count(*)::BIGINT AS journeys,
       count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(arrival_ts - prev) <= 168 * 3600000000)::BIGINT AS reattendances,
       count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(arrival_ts - prev) <= 168 * 3600000000) / count(*) AS rate,
       count(DISTINCT patient_id)::BIGINT AS patients
FROM p GROUP BY period
