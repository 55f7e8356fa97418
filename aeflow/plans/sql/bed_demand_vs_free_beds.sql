WITH h AS (SELECT * FROM (SELECT DISTINCT ward_id FROM ({census_readings})),
           (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start)),
j AS (SELECT upper(rtrim(ward_id)) AS ward_id, dta_ts, ward_ts FROM ({silver_journeys}) WHERE ward_ts > dta_ts),
w AS (SELECT h.ward_id, h.hour_start, count(*) AS waiting FROM h JOIN j ON j.ward_id = h.ward_id AND dta_ts <= hour_start AND ward_ts > hour_start GROUP BY ALL)
SELECT h.ward_id, h.hour_start, coalesce(w.waiting, 0), r.updated_ts, r.total_beds - r.occupied_beds
FROM h LEFT JOIN w ON w.ward_id = h.ward_id AND w.hour_start = h.hour_start
ASOF LEFT JOIN ({census_readings}) r ON r.ward_id = h.ward_id AND r.updated_ts <= h.hour_start
