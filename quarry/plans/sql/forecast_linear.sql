-- Least-squares line on the bucket index fitted on train, scored on both splits.
WITH p AS (SELECT site_id, try_strptime(trim(Date) || ' ' || trim(Time), '%d/%m/%Y %I:%M:%S %p') AS t, CarCount, BikeCount, BusCount, TruckCount, Total FROM traffic_counts), r AS (SELECT *, row_number() OVER (PARTITION BY site_id, t ORDER BY Total DESC, CarCount DESC NULLS LAST, BikeCount DESC NULLS LAST, BusCount DESC NULLS LAST, TruckCount DESC NULLS LAST) AS rn FROM p WHERE t IS NOT NULL AND Total IS NOT NULL), s AS (SELECT site_id, t, CarCount, BikeCount, BusCount, TruckCount, Total FROM r WHERE rn = 1), n AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY t) - 1 AS i FROM s), h AS (SELECT site_id, i // 4 AS bucket, sum(Total)::DOUBLE AS total FROM n GROUP BY site_id, i // 4), hs AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY site_id ORDER BY bucket) - 1 < floor(0.9 * count(*) OVER (PARTITION BY site_id)) THEN 'train' ELSE 'test' END AS split FROM h), fit AS (SELECT site_id, regr_slope(total, bucket) AS slope, regr_intercept(total, bucket) AS intercept FROM hs WHERE split = 'train' GROUP BY site_id),
pr AS (SELECT hs.site_id, split, slope, intercept, total AS actual, intercept + slope * bucket AS predicted FROM hs JOIN fit USING (site_id))
SELECT site_id, split, any_value(slope) AS slope, any_value(intercept) AS intercept, sqrt(avg((actual - predicted)^2)) AS rmse, avg(abs(actual - predicted)) AS mae,
 CASE WHEN var_pop(actual) > 0 THEN 1 - sum((actual - predicted)^2) / (var_pop(actual) * count(*)) END AS r2
FROM pr GROUP BY site_id, split
