-- Readings whose occupancy is outside 0..100, repeats kept.
SELECT ward_id, updated_ts, total_beds, occupied_beds, occupancy_pct
FROM ({census_with_occupancy}) WHERE occupancy_pct < 0 OR occupancy_pct > 100
