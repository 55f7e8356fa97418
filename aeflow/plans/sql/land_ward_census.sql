-- Raw census table after appending every row as one batch: values unchanged.
SELECT ward_id, ward_name, specialty, total_beds, occupied_beds, updated_ts FROM ward_census
