-- Every ward in every run after its first one, less those in which it has a reading.
WITH c AS (SELECT DISTINCT upper(rtrim(ward_id)) AS ward_id, updated_ts FROM ward_census WHERE updated_ts IS NOT NULL),
t AS (SELECT updated_ts, updated_ts - lag(updated_ts) OVER (ORDER BY updated_ts) AS gap FROM (SELECT DISTINCT updated_ts FROM c)),
r AS (SELECT updated_ts, sum(CASE WHEN gap <= INTERVAL 1 SECOND THEN 0 ELSE 1 END) OVER (ORDER BY updated_ts) AS run FROM t),
runs AS (SELECT run, min(updated_ts) AS run_start FROM r GROUP BY run),
seen AS (SELECT ward_id, run, max(updated_ts) AS last_ts FROM c JOIN r USING (updated_ts) GROUP BY ALL),
missing AS (
  SELECT w.ward_id, runs.run, runs.run_start FROM (SELECT ward_id, min(run) AS first_run FROM seen GROUP BY 1) w
  JOIN runs ON runs.run > w.first_run ANTI JOIN seen ON seen.ward_id = w.ward_id AND seen.run = runs.run
)
SELECT m.run_start, m.ward_id, max(s.last_ts), (m.run - max(s.run))::BIGINT
FROM missing m JOIN seen s ON s.ward_id = m.ward_id AND s.run < m.run GROUP BY m.run_start, m.ward_id, m.run
