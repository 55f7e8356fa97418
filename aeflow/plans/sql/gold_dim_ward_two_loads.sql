WITH s1 AS ({snapshot_before_cutover}), s2 AS ({silver_ward_snapshot}),
d1 AS (SELECT row_number() OVER (ORDER BY ward_id) AS ward_key, ward_id, ward_name, specialty, total_beds FROM s1),
m AS (SELECT d1.ward_key, coalesce(d1.ward_id, s2.ward_id) AS ward_id,
             s2.ward_id IS NOT NULL AND (d1.ward_id IS NULL OR coalesce(d1.ward_name, '') <> coalesce(s2.ward_name, '')
               OR coalesce(d1.specialty, '') <> coalesce(s2.specialty, '') OR coalesce(d1.total_beds, 0) <> coalesce(s2.total_beds, 0)) AS take,
             d1.ward_name AS n1, d1.specialty AS p1, d1.total_beds AS b1, s2.ward_name AS n2, s2.specialty AS p2, s2.total_beds AS b2
      FROM d1 FULL OUTER JOIN s2 ON d1.ward_id = s2.ward_id),
top AS (SELECT coalesce(max(ward_key), 0) AS t FROM d1)
SELECT (CASE WHEN ward_key IS NOT NULL THEN ward_key
             ELSE (SELECT t FROM top) + row_number() OVER (PARTITION BY ward_key IS NULL ORDER BY ward_id) END)::INT AS ward_key,
       ward_id, CASE WHEN take THEN n2 ELSE n1 END AS ward_name, CASE WHEN take THEN p2 ELSE p1 END AS specialty,
       CASE WHEN take THEN b2 ELSE b1 END AS total_beds
FROM m
UNION ALL SELECT -1, 'UNK', 'Unknown', 'Unknown', 0
