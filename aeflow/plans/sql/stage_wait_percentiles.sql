WITH v AS (
  SELECT period, 'arrival_to_triage' AS stage, mins_arrival_to_triage AS x FROM ({month_of_journeys})
  UNION ALL SELECT period, 'triage_to_doctor', mins_triage_to_doctor FROM ({month_of_journeys})
  UNION ALL SELECT period, 'doctor_to_dta', mins_doctor_to_dta FROM ({month_of_journeys})
  UNION ALL SELECT period, 'dta_to_ward', mins_dta_to_ward FROM ({month_of_journeys})
  UNION ALL SELECT period, 'total', mins_total FROM ({month_of_journeys})
),
r AS (SELECT period, stage, x, row_number() OVER (PARTITION BY period, stage ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY period, stage) AS n FROM v WHERE x IS NOT NULL)
SELECT period, stage, max(n)::BIGINT AS n,
       min(x) FILTER (WHERE rn * 100 >= n * 50)::INT AS p50, min(x) FILTER (WHERE rn * 100 >= n * 95)::INT AS p95
FROM r GROUP BY period, stage
