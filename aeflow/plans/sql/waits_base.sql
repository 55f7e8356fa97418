-- Journey fact rows joined to the ward dimension (used by the wait reports).
SELECT f.*, w.ward_id AS dim_ward_id, w.specialty AS dim_specialty
FROM ({gold_fact_journey}) f LEFT JOIN ({gold_dim_ward}) w ON f.ward_key = w.ward_key
