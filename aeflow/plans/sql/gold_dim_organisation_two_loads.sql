WITH m AS (SELECT upper(rtrim(org_code)) AS org_code, org_name, period FROM ({silver_provider_months})),
pick AS (SELECT org_code, arg_max(org_name, struct_pack(p := period, n := org_name)) AS org_name FROM m GROUP BY 1),
pick1 AS (SELECT org_code, arg_max(org_name, struct_pack(p := period, n := org_name)) AS org_name FROM m
          WHERE period < DATE '2025-01-01' GROUP BY 1),
d1 AS (SELECT row_number() OVER (ORDER BY org_code) AS org_key, org_code, org_name FROM pick1),
x AS (SELECT d1.org_key, coalesce(d1.org_code, p.org_code) AS org_code,
             CASE WHEN p.org_code IS NOT NULL AND (d1.org_code IS NULL OR coalesce(d1.org_name, '') <> coalesce(p.org_name, ''))
                  THEN p.org_name ELSE d1.org_name END AS org_name
      FROM d1 FULL OUTER JOIN pick p ON d1.org_code = p.org_code),
top AS (SELECT coalesce(max(org_key), 0) AS t FROM d1)
SELECT (CASE WHEN org_key IS NOT NULL THEN org_key
             ELSE (SELECT t FROM top) + row_number() OVER (PARTITION BY org_key IS NULL ORDER BY org_code) END)::INT AS org_key,
       org_code, org_name FROM x
UNION ALL SELECT -1, 'UNK', 'Unknown'
