-- Trailing means of Total.
WITH p AS (SELECT site_id, try_strptime(trim(Date) || ' ' || trim(Time), '%d/%m/%Y %I:%M:%S %p') AS t, CarCount, BikeCount, BusCount, TruckCount, Total FROM traffic_counts), r AS (SELECT *, row_number() OVER (PARTITION BY site_id, t ORDER BY Total DESC, CarCount DESC NULLS LAST, BikeCount DESC NULLS LAST, BusCount DESC NULLS LAST, TruckCount DESC NULLS LAST) AS rn FROM p WHERE t IS NOT NULL AND Total IS NOT NULL), s AS (SELECT site_id, t, CarCount, BikeCount, BusCount, TruckCount, Total FROM r WHERE rn = 1)
SELECT site_id, t,
 CASE WHEN row_number() OVER w >= 3 THEN avg(Total) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS smooth_3,
 CASE WHEN row_number() OVER w >= 5 THEN avg(Total) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS smooth_5,
 CASE WHEN row_number() OVER w >= 10 THEN avg(Total) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS smooth_10,
 CASE WHEN row_number() OVER w >= 15 THEN avg(Total) OVER (w ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) END AS smooth_15
FROM s WINDOW w AS (PARTITION BY site_id ORDER BY t)
