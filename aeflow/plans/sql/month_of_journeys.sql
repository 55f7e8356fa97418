SELECT *, date_trunc('month', arrival_ts)::DATE AS period FROM ({silver_journeys})
