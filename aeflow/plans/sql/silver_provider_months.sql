-- Clean monthly provider rows: period parsed from MSitAE-<MONTH>-<YYYY>, lenient counts.
SELECT parsed AS period, org_code, org_name,
  {lenient_att} AS attendances, {lenient_over} AS over_4h, {lenient_w412} AS waited_4_12h,
  {lenient_w12} AS waited_12h_plus, {lenient_adm} AS admissions
FROM ({provider_classified}) WHERE reason IS NULL
