-- Each ward's own latest reading.
SELECT ward_id, ward_name, specialty, total_beds, occupied_beds, occupancy_pct, updated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY ward_id ORDER BY updated_ts DESC) AS rn FROM ({census_readings})
) WHERE rn = 1
