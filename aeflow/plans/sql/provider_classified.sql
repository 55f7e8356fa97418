-- Landing rows with their parsed period and the first reason they are left out, if any.
WITH p AS (
  SELECT *, CASE WHEN lower(period) LIKE 'msitae-%' AND strpos(substr(period, 8), '-') > 1
                 THEN 7 + strpos(substr(period, 8), '-') ELSE 0 END AS hy
  FROM ({load_provider_returns})
),
q AS (SELECT *, upper(substr(period, 8, hy - 8)) AS mon, substr(period, hy + 1, 4) AS yr FROM p),
t AS (
  SELECT *, CASE WHEN hy > 8 AND regexp_full_match(yr, '[0-9]{4}') THEN
      make_date(yr::INT, list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST',
                                        'SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], mon), 1) END AS parsed
  FROM q
)
SELECT *, CASE WHEN upper(rtrim(org_code)) = 'TOTAL' THEN 'totals' WHEN org_code IS NULL THEN 'missing_code'
               WHEN hy <= 8 THEN 'bad_period' WHEN parsed IS NULL THEN 'unknown_period' END AS reason
FROM t
