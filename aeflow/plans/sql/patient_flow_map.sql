-- Each recorded stage with the one that follows it in time; the last leads to 'end'.
WITH e AS (
  SELECT journey_key, breached_4h, s.k, s.stage, s.time FROM (
    SELECT journey_key, breached_4h, unnest([
      {'k': 0, 'stage': 'arrival', 'time': arrival_ts}, {'k': 1, 'stage': 'triage', 'time': triage_ts},
      {'k': 2, 'stage': 'doctor', 'time': doctor_ts}, {'k': 3, 'stage': 'dta', 'time': dta_ts},
      {'k': 4, 'stage': 'ward', 'time': ward_ts}, {'k': 5, 'stage': 'discharge', 'time': discharge_ts}]) AS s
    FROM ({silver_journeys})) WHERE s.time IS NOT NULL
),
n AS (SELECT *, lead(stage) OVER w AS next_stage, lead(time) OVER w AS next_at FROM e WINDOW w AS (PARTITION BY journey_key ORDER BY time, k))
SELECT stage, coalesce(next_stage, 'end'), count(*),
       count(*) / (SELECT count(*) FROM e WHERE e.stage = n.stage)::DOUBLE, sum(breached_4h)::BIGINT,
       median((epoch_us(next_at) - epoch_us(time)) / 60000000.0)
FROM n GROUP BY 1, 2, n.stage
