SELECT file_name, line_no, reason, period, org_code FROM ({provider_classified}) WHERE reason IS NOT NULL
