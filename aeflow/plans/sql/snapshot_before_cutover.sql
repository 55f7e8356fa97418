-- Snapshot of the census readings before the second-load cut-over.
WITH ward_census AS (SELECT * FROM main.ward_census WHERE updated_ts < TIMESTAMP '2025-07-01 00:00:00')
{silver_ward_snapshot}
