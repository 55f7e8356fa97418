WITH m AS (SELECT upper(rtrim(org_code)) AS org_code, org_name, period FROM ({silver_provider_months})),
l AS (SELECT org_code, max(period) AS p FROM m GROUP BY 1),
n AS (SELECT m.org_code, max(m.org_name) AS org_name FROM m JOIN l ON m.org_code = l.org_code AND m.period = l.p GROUP BY 1)
SELECT row_number() OVER (ORDER BY org_code)::INT AS org_key, org_code, org_name FROM n
UNION ALL SELECT -1, 'UNK', 'Unknown'
