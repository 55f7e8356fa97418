-- Bed-weighted mean and peak occupancy per ward per day; exact repeats count once.
WITH d AS (SELECT DISTINCT * FROM ward_census WHERE updated_ts IS NOT NULL),
c AS (
  SELECT upper(rtrim(ward_id)) AS ward_id, CAST(updated_ts AS DATE) AS reading_date, total_beds, occupied_beds,
         CASE WHEN total_beds IS NULL OR total_beds <= 0 THEN 0::DECIMAL(5,2)
              ELSE (((occupied_beds::BIGINT * 20000 + total_beds) // (2 * total_beds)) * 0.01)::DECIMAL(5,2) END AS pct
  FROM d
)
SELECT ward_id, reading_date, count(*)::BIGINT AS readings,
       100.0 * sum(occupied_beds) FILTER (WHERE occupied_beds IS NOT NULL AND total_beds > 0)
             / nullif(sum(total_beds) FILTER (WHERE occupied_beds IS NOT NULL AND total_beds > 0), 0) AS weighted_pct,
       max(pct) AS peak_pct
FROM c GROUP BY ward_id, reading_date
