-- One reading per (ward, time): the tie order of the snapshot picks among equal times.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ward_id, updated_ts ORDER BY total_beds DESC NULLS LAST,
         occupied_beds DESC NULLS LAST, ward_name ASC NULLS LAST, specialty ASC NULLS LAST) AS rn
  FROM ({census_with_occupancy}) WHERE updated_ts IS NOT NULL
) WHERE rn = 1
