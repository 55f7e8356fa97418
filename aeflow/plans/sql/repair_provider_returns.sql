-- Provider lines once each, with unreadable fields taken from the file's other lines and totals.
WITH raw AS (SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM ({provider_classified}) GROUP BY ALL),
lines AS (SELECT *, coalesce(upper(rtrim(org_code)) = 'TOTAL', false) AS total, nullif(upper(rtrim(org_code)), '') AS code FROM raw),
counts AS (SELECT * EXCLUDE (period, org_code, parent_org, org_name, hy, mon, yr, parsed, reason, code) FROM lines),
long AS (FROM counts UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (file_name, line_no, total))))),
nums AS (SELECT file_name, line_no, total, field, TRY_CAST(CASE WHEN regexp_full_match(trim(text), '[+-]?[0-9]+') THEN trim(text)
                WHEN regexp_full_match(trim(text), '[+-]?[0-9]{1,3}(,[0-9]{3})+') THEN replace(trim(text), ',', '') END AS INT)::BIGINT AS v,
                coalesce(regexp_full_match(trim(text), '[+-]?[0-9]+') AND TRY_CAST(trim(text) AS INT) IS NOT NULL, false) AS plain FROM long),
cols AS (SELECT file_name, field, coalesce(sum(v) FILTER (NOT total), 0) AS s, count(*) FILTER (NOT total AND v IS NULL) AS bad,
                count(*) FILTER (total) AS totals, max(v) FILTER (total) AS t FROM nums GROUP BY ALL),
files AS (SELECT file_name, bool_and(totals = 1 AND (bad > 0 OR t IS NULL OR s = t)) AS good FROM cols GROUP BY ALL),
fixed AS (SELECT n.file_name, n.line_no, n.field, n.plain, coalesce(n.v, CASE WHEN f.good AND c.bad = 1 AND c.t - c.s >= 0 THEN c.t - c.s END)::BIGINT AS v
          FROM nums n JOIN cols c USING (file_name, field) JOIN files f USING (file_name) WHERE NOT n.total),
wide AS (SELECT file_name, line_no, max(v) FILTER (field = 'att_type1') AS a, max(v) FILTER (field = 'over4h_type1') AS b,
                max(v) FILTER (field = 'waited_4_12h') AS c, max(v) FILTER (field = 'waited_12h_plus') AS d, max(v) FILTER (field = 'adm_type1') AS e,
                list(field) FILTER (v IS NOT NULL AND NOT plain) AS odd FROM fixed GROUP BY ALL),
periods AS (SELECT file_name, any_value(parsed) AS p FROM lines GROUP BY ALL HAVING count(DISTINCT parsed) = 1),
names AS (SELECT org_name, any_value(code) AS c FROM lines WHERE org_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT code) = 1),
known AS (SELECT l.*, coalesce(l.parsed, p.p) AS the_period, coalesce(l.code, n.c) AS the_code
          FROM lines l LEFT JOIN periods p USING (file_name) LEFT JOIN names n USING (org_name) WHERE NOT l.total)
SELECT k.file_name, k.line_no, k.the_period, k.the_code, k.org_name, w.a, w.b, w.c, w.d, w.e,
       list_filter([CASE WHEN k.parsed IS NULL AND k.the_period IS NOT NULL THEN 'period' END, CASE WHEN k.code IS NULL AND k.the_code IS NOT NULL THEN 'org_code' END,
                    CASE WHEN list_contains(w.odd, 'att_type1') THEN 'attendances' END, CASE WHEN list_contains(w.odd, 'over4h_type1') THEN 'over_4h' END,
                    CASE WHEN list_contains(w.odd, 'waited_4_12h') THEN 'waited_4_12h' END, CASE WHEN list_contains(w.odd, 'waited_12h_plus') THEN 'waited_12h_plus' END,
                    CASE WHEN list_contains(w.odd, 'adm_type1') THEN 'admissions' END], lambda x: x IS NOT NULL)
FROM known k JOIN wide w USING (file_name, line_no)
