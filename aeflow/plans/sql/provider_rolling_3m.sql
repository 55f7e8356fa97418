WITH p AS ({provider_four_hour_performance})
SELECT c.org_code, c.period, count(*)::INT AS months_reported, sum(o.attendances)::BIGINT AS attendances_3m,
       sum(o.over_4h)::BIGINT AS over_4h_3m,
       CASE WHEN sum(o.attendances) <> 0 THEN 100.0 * (sum(o.attendances) - sum(o.over_4h)) / sum(o.attendances) END AS pct_within_4h_3m
FROM p c JOIN p o ON o.org_code = c.org_code AND o.period BETWEEN c.period - INTERVAL 2 MONTH AND c.period
GROUP BY c.org_code, c.period
