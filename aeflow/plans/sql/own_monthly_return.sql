WITH j AS (SELECT *, upper(rtrim(discharge_reason)) = 'ADMITTED' AS admitted FROM ({silver_journeys}))
SELECT 'MSitAE-' || upper(strftime(date_trunc('month', arrival_ts), '%B-%Y')), count(*), sum(breached_4h)::BIGINT,
       count(*) FILTER (admitted AND mins_dta_to_ward > 240 AND mins_dta_to_ward <= 720),
       count(*) FILTER (admitted AND mins_dta_to_ward > 720), count(*) FILTER (admitted)
FROM j GROUP BY date_trunc('month', arrival_ts)
