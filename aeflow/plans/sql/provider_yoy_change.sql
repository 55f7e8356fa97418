WITH p AS ({provider_four_hour_performance})
SELECT c.org_code, c.period, c.attendances, o.attendances AS prior_attendances,
       CASE WHEN o.attendances <> 0 THEN 100.0 * (c.attendances - o.attendances) / o.attendances END AS change_pct
FROM p c LEFT JOIN p o ON o.org_code = c.org_code AND o.period = c.period - INTERVAL 12 MONTH
WHERE c.period - INTERVAL 12 MONTH >= (SELECT min(period) FROM p)
