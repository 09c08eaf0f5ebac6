WITH series AS (
-- One reading per site and slot: the largest Total, then Car, Bike, Bus, Truck counts.
WITH p AS (
  SELECT site_id, try_strptime(trim(Date) || ' ' || trim(Time), '%d/%m/%Y %I:%M:%S %p') AS t, CarCount, BikeCount, BusCount, TruckCount, Total
  FROM traffic_counts),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id, t ORDER BY Total DESC, CarCount DESC NULLS LAST, BikeCount DESC NULLS LAST,
        BusCount DESC NULLS LAST, TruckCount DESC NULLS LAST) AS rn FROM p WHERE t IS NOT NULL AND Total IS NOT NULL)
SELECT site_id, t, CarCount, BikeCount, BusCount, TruckCount, Total FROM r WHERE rn = 1
),
half_hours AS (
  SELECT site_id, time_bucket(INTERVAL 30 MINUTE, t) AS t, avg("Total") AS mean FROM series GROUP BY ALL
),
smoothed AS (
  SELECT site_id, t, avg(mean) OVER (w ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS smoothed
  FROM half_hours WINDOW w AS (PARTITION BY site_id ORDER BY t)
  QUALIFY row_number() OVER w >= 15
),
parts AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY site_id ORDER BY t) <= 9 * count(*) OVER (PARTITION BY site_id) // 10 THEN 'train' ELSE 'test' END AS split
  FROM smoothed
),
trained AS (
  SELECT site_id, avg(smoothed) AS mean, stddev_pop(smoothed) AS spread, min(smoothed) = max(smoothed) AS same
  FROM parts WHERE split = 'train' GROUP BY site_id
)
SELECT site_id, t, smoothed, CASE WHEN same THEN 0.0 ELSE (smoothed - mean) / spread END AS scaled, split
FROM parts LEFT JOIN trained USING (site_id)
