SELECT period, count(DISTINCT upper(rtrim(org_code)))::BIGINT AS organisations,
       sum(attendances)::BIGINT AS attendances, sum(over_4h)::BIGINT AS over_4h, sum(waited_4_12h)::BIGINT AS waited_4_12h,
       sum(waited_12h_plus)::BIGINT AS waited_12h_plus, sum(admissions)::BIGINT AS admissions,
       CASE WHEN sum(attendances) <> 0 THEN 100.0 * (sum(attendances) - sum(over_4h)) / sum(attendances) END AS pct_within_4h
FROM ({silver_provider_months}) GROUP BY period
