SELECT dim_specialty AS specialty, make_date(arrival_date_key // 10000, (arrival_date_key // 100) % 100, 1) AS period,
       count(*)::BIGINT AS admissions, avg(mins_dta_to_ward) AS mean_dta_to_ward, sum(breached_4h)::BIGINT AS breaches
FROM ({waits_base}) WHERE ward_key <> -1 GROUP BY 1, 2
