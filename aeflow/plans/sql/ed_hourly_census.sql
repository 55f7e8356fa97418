WITH j AS ({silver_journeys}),
b AS (SELECT min(year(arrival_ts)) AS y0, max(year(arrival_ts)) AS y1 FROM j),
g AS (SELECT unnest(generate_series(make_timestamp(y0, 1, 1, 0, 0, 0), make_timestamp(y1, 12, 31, 23, 0, 0), INTERVAL 1 HOUR)) AS hour_start FROM b),
s AS (SELECT arrival_ts, discharge_ts FROM j WHERE discharge_ts IS NOT NULL AND discharge_ts > arrival_ts),
present AS (SELECT g.hour_start, count(s.arrival_ts) AS present FROM g
            LEFT JOIN s ON s.arrival_ts <= g.hour_start AND s.discharge_ts > g.hour_start GROUP BY 1),
arr AS (SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS arrivals FROM j GROUP BY 1)
SELECT p.hour_start, p.present::BIGINT AS present, coalesce(a.arrivals, 0)::BIGINT AS arrivals
FROM present p LEFT JOIN arr a USING (hour_start)
