WITH h AS (SELECT *, coalesce(occupancy_pct >= 95, false) AS high,
                  row_number() OVER (PARTITION BY ward_id ORDER BY updated_ts) AS idx
           FROM ({census_readings})),
g AS (SELECT *, sum(CASE WHEN high THEN 0 ELSE 1 END) OVER (PARTITION BY ward_id ORDER BY updated_ts ROWS UNBOUNDED PRECEDING) AS grp FROM h),
runs AS (SELECT ward_id, grp, min(updated_ts) AS run_start, max(updated_ts) AS run_end, count(*)::BIGINT AS readings,
                max(occupancy_pct) AS peak_pct, min(idx) AS i0
         FROM g WHERE high GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT r.ward_id, r.run_start, g.updated_ts AS alert_ts, r.run_end, r.readings, r.peak_pct
FROM runs r JOIN g ON g.ward_id = r.ward_id AND g.grp = r.grp AND g.idx = r.i0 + 2
