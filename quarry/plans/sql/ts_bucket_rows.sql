-- Buckets of 4, 96 and 672 consecutive records.
WITH p AS (SELECT site_id, try_strptime(trim(Date) || ' ' || trim(Time), '%d/%m/%Y %I:%M:%S %p') AS t, CarCount, BikeCount, BusCount, TruckCount, Total FROM traffic_counts), r AS (SELECT *, row_number() OVER (PARTITION BY site_id, t ORDER BY Total DESC, CarCount DESC NULLS LAST, BikeCount DESC NULLS LAST, BusCount DESC NULLS LAST, TruckCount DESC NULLS LAST) AS rn FROM p WHERE t IS NOT NULL AND Total IS NOT NULL), s AS (SELECT site_id, t, CarCount, BikeCount, BusCount, TruckCount, Total FROM r WHERE rn = 1), n AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY t) - 1 AS i FROM s)
SELECT site_id, size::INTEGER AS size, (i // size)::BIGINT AS bucket, min(t) AS first_t, sum(CarCount)::BIGINT AS car, sum(BikeCount)::BIGINT AS bike, sum(BusCount)::BIGINT AS bus, sum(TruckCount)::BIGINT AS truck, sum(Total)::BIGINT AS total
FROM n, (VALUES (4), (96), (672)) v(size) GROUP BY site_id, size, i // size
