-- Current ward snapshot: readings at the table-wide latest time, one per ward, with
-- exact half-up occupancy. Embedded by the journey queries.
SELECT ward_id, ward_name, specialty, total_beds, occupied_beds,
       CASE WHEN total_beds IS NULL OR total_beds <= 0 THEN 0::DECIMAL(5,2)
            WHEN occupied_beds < 0 THEN (-(((-occupied_beds::BIGINT) * 20000 + total_beds) // (2 * total_beds)) * 0.01)::DECIMAL(5,2)
            ELSE (((occupied_beds::BIGINT * 20000 + total_beds) // (2 * total_beds)) * 0.01)::DECIMAL(5,2) END AS occupancy_pct,
       updated_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY ward_id ORDER BY total_beds DESC NULLS LAST, occupied_beds DESC NULLS LAST,
                                                    ward_name ASC NULLS LAST, specialty ASC NULLS LAST) AS rn
  FROM (SELECT upper(rtrim(ward_id)) AS ward_id, ward_name, specialty, total_beds, occupied_beds, updated_ts
        FROM ward_census WHERE updated_ts = (SELECT max(updated_ts) FROM ward_census))
) WHERE rn = 1
