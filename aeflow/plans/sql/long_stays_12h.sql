SELECT CAST(arrival_ts AS DATE) AS arrival_date, count(mins_total)::BIGINT AS completed,
       count(*) FILTER (WHERE mins_total > 720)::BIGINT AS over_12h,
       count(*) FILTER (WHERE mins_total > 720 AND ward_id IS NOT NULL)::BIGINT AS over_12h_admitted,
       max(mins_total)::INT AS longest_mins
FROM ({silver_journeys}) GROUP BY 1
