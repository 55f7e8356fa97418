SELECT 'ae_visits' AS table_name, name AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_count, count(DISTINCT v)::BIGINT AS distinct_count
FROM (SELECT unnest(['patient_id','arrival_ts','triage_ts','doctor_ts','dta_ts','ward_ts','discharge_ts','discharge_reason','location','ingested_ts']) AS name,
             unnest([patient_id, arrival_ts::VARCHAR, triage_ts::VARCHAR, doctor_ts::VARCHAR, dta_ts::VARCHAR, ward_ts::VARCHAR,
                     discharge_ts::VARCHAR, discharge_reason, location, ingested_ts::VARCHAR]) AS v FROM ae_visits) GROUP BY name
UNION ALL
SELECT 'ward_census', name, count(*)::BIGINT, count(*) FILTER (WHERE v IS NULL)::BIGINT, count(DISTINCT v)::BIGINT
FROM (SELECT unnest(['ward_id','ward_name','specialty','total_beds','occupied_beds','updated_ts']) AS name,
             unnest([ward_id, ward_name, specialty, total_beds::VARCHAR, occupied_beds::VARCHAR, updated_ts::VARCHAR]) AS v
      FROM ward_census) GROUP BY name
UNION ALL
SELECT 'return_lines', name, count(*)::BIGINT, count(*) FILTER (WHERE v IS NULL)::BIGINT, count(DISTINCT v)::BIGINT
FROM (SELECT unnest(['file_name','line_no','line']) AS name, unnest([file_name, line_no::VARCHAR, line]) AS v FROM return_lines)
GROUP BY name
