SELECT upper(rtrim(org_code)) AS org_code, period, sum(attendances)::BIGINT AS attendances, sum(over_4h)::BIGINT AS over_4h,
       CASE WHEN sum(attendances) <> 0 THEN 100.0 * (sum(attendances) - sum(over_4h)) / sum(attendances) END AS pct_within_4h
FROM ({silver_provider_months}) GROUP BY 1, 2
