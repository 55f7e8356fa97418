SELECT (h * 100 + m)::INT AS time_key, h::INT AS hour, m::INT AS minute,
       CASE WHEN h < 6 THEN 'Night' WHEN h < 12 THEN 'Morning' WHEN h < 18 THEN 'Afternoon' ELSE 'Evening' END AS day_band
FROM (SELECT unnest(range(24)) AS h), (SELECT unnest(range(60)) AS m)
