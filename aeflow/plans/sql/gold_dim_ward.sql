-- Ward dimension loaded once from the snapshot, plus the unknown member.
SELECT row_number() OVER (ORDER BY ward_id)::INT AS ward_key, ward_id, ward_name, specialty, total_beds
FROM ({silver_ward_snapshot})
UNION ALL SELECT -1, 'UNK', 'Unknown', 'Unknown', 0
