-- Total shifted by 1 to 4 records.
WITH p AS (SELECT site_id, try_strptime(trim(Date) || ' ' || trim(Time), '%d/%m/%Y %I:%M:%S %p') AS t, CarCount, BikeCount, BusCount, TruckCount, Total FROM traffic_counts), r AS (SELECT *, row_number() OVER (PARTITION BY site_id, t ORDER BY Total DESC, CarCount DESC NULLS LAST, BikeCount DESC NULLS LAST, BusCount DESC NULLS LAST, TruckCount DESC NULLS LAST) AS rn FROM p WHERE t IS NOT NULL AND Total IS NOT NULL), s AS (SELECT site_id, t, CarCount, BikeCount, BusCount, TruckCount, Total FROM r WHERE rn = 1)
SELECT site_id, t, Total, lag(Total, 1) OVER w AS lag_1, lag(Total, 2) OVER w AS lag_2, lag(Total, 3) OVER w AS lag_3, lag(Total, 4) OVER w AS lag_4 FROM s WINDOW w AS (PARTITION BY site_id ORDER BY t)
