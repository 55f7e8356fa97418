SELECT isodow(arrival_ts)::INT AS day_of_week, hour(arrival_ts)::INT AS hour, count(*)::BIGINT AS arrivals,
       sum(breached_4h)::BIGINT AS breaches, count(ward_id)::BIGINT AS admitted
FROM ({silver_journeys}) GROUP BY 1, 2
