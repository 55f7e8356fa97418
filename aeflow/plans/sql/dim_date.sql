WITH f AS ({gold_fact_journey}),
y AS (SELECT arrival_date_key // 10000 AS y FROM f UNION ALL SELECT dta_date_key // 10000 FROM f
      UNION ALL SELECT discharge_date_key // 10000 FROM f UNION ALL SELECT year(period) FROM ({silver_provider_months})),
b AS (SELECT min(y) AS y0, max(y) AS y1 FROM y WHERE y IS NOT NULL),
d AS (SELECT unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM b)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d AS full_date, day(d)::INT AS day_of_month,
       dayname(d) AS day_name, isodow(d)::INT AS day_of_week, monthname(d) AS month_name, month(d)::INT AS month_of_year,
       quarter(d)::INT AS quarter, year(d)::INT AS year
FROM d
