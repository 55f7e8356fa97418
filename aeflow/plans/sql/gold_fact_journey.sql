-- Journey fact of one load: date/time keys and the ward key from a dimension that
-- numbers snapshot wards in ward-id string order (-1 when null or unmatched).
WITH j AS ({silver_journeys}),
dim AS (SELECT ward_id, row_number() OVER (ORDER BY ward_id)::INT AS ward_key FROM ({silver_ward_snapshot}))
SELECT j.journey_key,
       (year(arrival_ts) * 10000 + month(arrival_ts) * 100 + day(arrival_ts))::INT AS arrival_date_key,
       (hour(arrival_ts) * 100 + minute(arrival_ts))::INT AS arrival_time_key,
       (year(dta_ts) * 10000 + month(dta_ts) * 100 + day(dta_ts))::INT AS dta_date_key,
       (hour(dta_ts) * 100 + minute(dta_ts))::INT AS dta_time_key,
       (year(discharge_ts) * 10000 + month(discharge_ts) * 100 + day(discharge_ts))::INT AS discharge_date_key,
       (hour(discharge_ts) * 100 + minute(discharge_ts))::INT AS discharge_time_key,
       coalesce(dim.ward_key, -1)::INT AS ward_key,
       mins_arrival_to_triage, mins_triage_to_doctor, mins_doctor_to_dta, mins_dta_to_ward, mins_total,
       breached_4h, occupancy_pct
FROM j LEFT JOIN dim ON upper(rtrim(j.ward_id)) = dim.ward_id
