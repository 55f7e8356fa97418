WITH m AS (SELECT upper(rtrim(org_code)) AS org_code, org_name, period FROM ({silver_provider_months}) WHERE org_name IS NOT NULL),
n AS (SELECT org_code, org_name, min(period) AS first_period, max(period) AS last_period,
             count(DISTINCT period)::BIGINT AS months FROM m GROUP BY 1, 2)
SELECT * FROM n WHERE org_code IN (SELECT org_code FROM n GROUP BY org_code HAVING count(*) >= 2)
