WITH l AS (SELECT date_trunc('month', arrival_ts)::DATE AS period, count(mins_total)::BIGINT AS local_completed,
                  sum(breached_4h) FILTER (WHERE mins_total IS NOT NULL) AS b FROM ({silver_journeys}) GROUP BY 1),
n AS (SELECT period, attendances AS national_attendances,
             CASE WHEN attendances <> 0 THEN 100.0 * over_4h / attendances END AS national_over_4h_pct
      FROM ({national_monthly_totals})),
x AS (SELECT coalesce(l.period, n.period) AS period, l.local_completed,
             CASE WHEN l.local_completed > 0 THEN 100.0 * l.b / l.local_completed END AS local_breach_pct,
             n.national_attendances, n.national_over_4h_pct
      FROM l FULL OUTER JOIN n ON l.period = n.period)
SELECT period, local_completed, local_breach_pct, national_attendances, national_over_4h_pct,
       local_breach_pct - national_over_4h_pct AS gap FROM x
