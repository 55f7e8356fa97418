-- Provider landing rows: each data line split into 22 fields, honouring quotes
-- (a doubled quote inside a quoted field is one quote); empty fields are null.
WITH l AS (
  SELECT file_name, line_no,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
  FROM return_lines WHERE line_no <> 1 AND line <> ''
),
u AS (
  SELECT file_name, line_no,
         list_transform(f, lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:length(x)-1], '""', '"') ELSE x END) AS f
  FROM l
)
SELECT file_name, line_no,
  nullif(f[1], '') AS period, nullif(f[2], '') AS org_code, nullif(f[3], '') AS parent_org, nullif(f[4], '') AS org_name,
  nullif(f[5], '') AS att_type1, nullif(f[6], '') AS att_type2, nullif(f[7], '') AS att_other,
  nullif(f[8], '') AS booked_type1, nullif(f[9], '') AS booked_type2, nullif(f[10], '') AS booked_other,
  nullif(f[11], '') AS over4h_type1, nullif(f[12], '') AS over4h_type2, nullif(f[13], '') AS over4h_other,
  nullif(f[14], '') AS booked_over4h_type1, nullif(f[15], '') AS booked_over4h_type2, nullif(f[16], '') AS booked_over4h_other,
  nullif(f[17], '') AS waited_4_12h, nullif(f[18], '') AS waited_12h_plus,
  nullif(f[19], '') AS adm_type1, nullif(f[20], '') AS adm_type2, nullif(f[21], '') AS adm_other, nullif(f[22], '') AS other_adm
FROM u
