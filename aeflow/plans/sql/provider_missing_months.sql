WITH m AS (SELECT DISTINCT upper(rtrim(org_code)) AS org_code, period FROM ({silver_provider_months})),
s AS (SELECT org_code, min(period) AS p0, max(period) AS p1 FROM m GROUP BY 1),
e AS (SELECT org_code, unnest(generate_series(p0, p1, INTERVAL 1 MONTH))::DATE AS missing_period FROM s)
SELECT e.org_code, e.missing_period FROM e
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.org_code = e.org_code AND m.period = e.missing_period)
