WITH j AS (SELECT journey_key, upper(rtrim(ward_id)) AS ward_id, dta_ts FROM ({silver_journeys})
           WHERE ward_id IS NOT NULL AND dta_ts IS NOT NULL),
m AS (SELECT j.journey_key, max(r.updated_ts) AS reading_ts FROM j
      LEFT JOIN ({census_readings}) r ON r.ward_id = j.ward_id AND r.updated_ts <= j.dta_ts GROUP BY 1)
SELECT j.journey_key, j.ward_id, j.dta_ts, m.reading_ts, r.occupancy_pct
FROM j JOIN m USING (journey_key)
LEFT JOIN ({census_readings}) r ON r.ward_id = j.ward_id AND r.updated_ts = m.reading_ts
