SELECT upper(rtrim(ward_id)) AS ward_id, period, count(*)::BIGINT AS decided,
       count(*) FILTER (WHERE mins_dta_to_ward > 240 AND mins_dta_to_ward <= 720)::BIGINT AS waited_4_12h,
       count(*) FILTER (WHERE mins_dta_to_ward > 720)::BIGINT AS waited_12h_plus,
       max(mins_dta_to_ward)::INT AS max_wait_mins
FROM ({month_of_journeys}) WHERE ward_id IS NOT NULL AND mins_dta_to_ward IS NOT NULL GROUP BY 1, 2
