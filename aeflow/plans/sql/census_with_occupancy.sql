-- Every census row with normalised ward id and exact half-up occupancy.
SELECT upper(rtrim(ward_id)) AS ward_id, ward_name, specialty, total_beds, occupied_beds, updated_ts,
       CASE WHEN total_beds IS NULL OR total_beds <= 0 THEN 0::DECIMAL(5,2)
            WHEN occupied_beds < 0 THEN (-(((-occupied_beds::BIGINT) * 20000 + total_beds) // (2 * total_beds)) * 0.01)::DECIMAL(5,2)
            ELSE (((occupied_beds::BIGINT * 20000 + total_beds) // (2 * total_beds)) * 0.01)::DECIMAL(5,2) END AS occupancy_pct
FROM ward_census
