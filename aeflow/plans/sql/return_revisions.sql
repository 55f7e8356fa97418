-- The latest delivery of each journey that every month's first day sees, counted per arrival month.
WITH k AS (SELECT patient_id || '_' || strftime(arrival_ts, '%Y%m%d%H%M%S') AS journey_key, * FROM ({land_visit_batch}) WHERE arrival_ts IS NOT NULL),
cuts AS (SELECT unnest(range(DATE '2025-02-01', DATE '2026-03-02', INTERVAL 1 MONTH)) AS cutoff),
c AS (SELECT * FROM (SELECT cuts.cutoff, k.*, row_number() OVER (PARTITION BY cutoff, journey_key ORDER BY ingested_ts DESC, triage_ts NULLS LAST,
             doctor_ts NULLS LAST, dta_ts NULLS LAST, ward_ts NULLS LAST, discharge_ts NULLS LAST,
             discharge_reason NULLS LAST, location NULLS LAST) AS rn FROM k JOIN cuts ON k.ingested_ts < cuts.cutoff) WHERE rn = 1),
m AS (SELECT *, coalesce(upper(rtrim(discharge_reason)) = 'ADMITTED', false) AS admitted, date_diff('minute', dta_ts, ward_ts) AS wait,
             date_diff('minute', arrival_ts, discharge_ts) AS total FROM c),
n AS (SELECT date_trunc('month', arrival_ts)::DATE AS period, cutoff::DATE AS cutoff, count(*) AS a, count(*) FILTER (total > 240) AS b,
             count(*) FILTER (admitted AND wait > 240 AND wait <= 720) AS c, count(*) FILTER (admitted AND wait > 720) AS d, count(*) FILTER (admitted) AS e
      FROM m WHERE cutoff >= date_trunc('month', arrival_ts) + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT period, cutoff, a, b, c, d, e, coalesce((a, b, c, d, e) <> lag((a, b, c, d, e)) OVER (PARTITION BY period ORDER BY cutoff), false) FROM n
