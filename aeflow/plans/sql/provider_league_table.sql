SELECT period, org_code, rnk::INT AS rank, attendances, pct_within_4h FROM (
  SELECT *, rank() OVER (PARTITION BY period ORDER BY pct_within_4h DESC) AS rnk
  FROM ({provider_four_hour_performance}) WHERE pct_within_4h IS NOT NULL
) WHERE rnk <= 10
