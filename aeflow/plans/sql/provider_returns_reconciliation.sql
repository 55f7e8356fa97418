WITH l AS ({load_provider_returns}),
u AS (SELECT file_name, line_no, org_code,
             unnest(['att_type1', 'att_type2', 'att_other', 'booked_type1', 'booked_type2', 'booked_other', 'over4h_type1', 'over4h_type2', 'over4h_other', 'booked_over4h_type1', 'booked_over4h_type2', 'booked_over4h_other', 'waited_4_12h', 'waited_12h_plus', 'adm_type1', 'adm_type2', 'adm_other', 'other_adm']) AS measure,
             unnest([att_type1, att_type2, att_other, booked_type1, booked_type2, booked_other, over4h_type1, over4h_type2, over4h_other, booked_over4h_type1, booked_over4h_type2, booked_over4h_other, waited_4_12h, waited_12h_plus, adm_type1, adm_type2, adm_other, other_adm]) AS v FROM l),
r AS (SELECT file_name, line_no, org_code, measure,
             coalesce(CASE WHEN regexp_full_match(trim(v), '[+-]?[0-9]+') THEN TRY_CAST(trim(v) AS INTEGER) END, 0)::BIGINT AS x FROM u),
d AS (SELECT file_name, measure, sum(x) FILTER (WHERE org_code IS NULL OR upper(rtrim(org_code)) <> 'TOTAL')::BIGINT AS detail_sum
      FROM r GROUP BY 1, 2),
t AS (SELECT file_name, measure, arg_min(x, line_no) AS total_value FROM r WHERE upper(rtrim(org_code)) = 'TOTAL' GROUP BY 1, 2)
SELECT d.file_name, d.measure, coalesce(d.detail_sum, 0)::BIGINT AS detail_sum, t.total_value,
       coalesce(d.detail_sum, 0) - t.total_value AS difference
FROM d LEFT JOIN t ON d.file_name = t.file_name AND d.measure = t.measure
