WITH c AS (SELECT upper(rtrim(ward_id)) AS ward_id, ward_name, specialty, updated_ts FROM ward_census
           WHERE updated_ts IS NOT NULL AND ward_name IS NOT NULL AND specialty IS NOT NULL),
p AS (SELECT *, lag(ward_name) OVER w AS pn, lag(specialty) OVER w AS ps, row_number() OVER w AS rn
      FROM c WINDOW w AS (PARTITION BY ward_id ORDER BY updated_ts, ward_name, specialty)),
f AS (SELECT *, sum(CASE WHEN rn = 1 OR pn <> ward_name OR ps <> specialty THEN 1 ELSE 0 END)
                OVER (PARTITION BY ward_id ORDER BY updated_ts, ward_name, specialty ROWS UNBOUNDED PRECEDING) AS version
      FROM p),
v AS (SELECT ward_id, version, min(ward_name) AS ward_name, min(specialty) AS specialty,
             min(updated_ts) AS valid_from, count(*)::BIGINT AS readings FROM f GROUP BY 1, 2)
SELECT ward_id, version::INT AS version, ward_name, specialty, valid_from,
       lead(valid_from) OVER (PARTITION BY ward_id ORDER BY version) AS valid_to, readings,
       lead(valid_from) OVER (PARTITION BY ward_id ORDER BY version) IS NULL AS is_current
FROM v
