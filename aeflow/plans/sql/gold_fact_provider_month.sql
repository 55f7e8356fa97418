WITH m AS ({silver_provider_months}), d AS ({gold_dim_organisation}),
k AS (SELECT (year(period) * 10000 + month(period) * 100 + day(period))::INT AS date_key,
             coalesce(d.org_key, -1)::INT AS org_key, attendances, over_4h, waited_4_12h, waited_12h_plus, admissions
      FROM m LEFT JOIN d ON upper(rtrim(m.org_code)) = d.org_code)
SELECT row_number() OVER (ORDER BY date_key, org_key, attendances, over_4h, waited_4_12h, waited_12h_plus, admissions)::INT AS fact_key, *
FROM k
