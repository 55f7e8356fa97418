WITH p AS (SELECT journey_key, patient_id, arrival_ts,
                  lag(arrival_ts) OVER (PARTITION BY patient_id ORDER BY arrival_ts) AS prev
           FROM ({silver_journeys})),
s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(arrival_ts - prev) > 72 * 3600000000 THEN 1 ELSE 0 END AS st FROM p),
e AS (SELECT *, sum(st) OVER (PARTITION BY patient_id ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING) AS ep FROM s)
SELECT journey_key, patient_id, ep::INT AS episode_no,
       min(arrival_ts) OVER (PARTITION BY patient_id, ep) AS episode_start,
       row_number() OVER (PARTITION BY patient_id, ep ORDER BY arrival_ts)::INT AS position
FROM e
