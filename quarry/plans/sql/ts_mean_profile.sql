-- Mean and population std of Total in ten equal segments.
WITH p AS (SELECT site_id, try_strptime(trim(Date) || ' ' || trim(Time), '%d/%m/%Y %I:%M:%S %p') AS t, CarCount, BikeCount, BusCount, TruckCount, Total FROM traffic_counts), r AS (SELECT *, row_number() OVER (PARTITION BY site_id, t ORDER BY Total DESC, CarCount DESC NULLS LAST, BikeCount DESC NULLS LAST, BusCount DESC NULLS LAST, TruckCount DESC NULLS LAST) AS rn FROM p WHERE t IS NOT NULL AND Total IS NOT NULL), s AS (SELECT site_id, t, CarCount, BikeCount, BusCount, TruckCount, Total FROM r WHERE rn = 1), n AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY t) - 1 AS i, count(*) OVER (PARTITION BY site_id) AS cnt, avg(Total) OVER (PARTITION BY site_id) AS overall FROM s)
SELECT site_id, ((10 * (i + 1) - 1) // cnt)::INTEGER AS segment, avg(Total) AS mean, stddev_pop(Total) AS std, any_value(overall) AS overall_mean FROM n GROUP BY site_id, (10 * (i + 1) - 1) // cnt
