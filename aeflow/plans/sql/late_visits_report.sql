WITH k AS (SELECT patient_id || '_' || strftime(arrival_ts, '%Y%m%d%H%M%S') AS journey_key, *
           FROM ({land_visit_batch}) WHERE arrival_ts IS NOT NULL),
f AS (SELECT journey_key, min(arrival_ts) AS arrival_ts, epoch_us(min(ingested_ts) - min(arrival_ts)) / 3600000000.0 AS delay
      FROM k GROUP BY journey_key)
SELECT CAST(arrival_ts AS DATE) AS arrival_date, count(*)::BIGINT AS journeys,
       count(*) FILTER (WHERE delay > 24)::BIGINT AS late_journeys, max(delay) AS max_delay_hours
FROM f GROUP BY 1
