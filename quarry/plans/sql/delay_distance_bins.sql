-- Right-closed bins of departure delay, distance and air time.
SELECT DepDelay, Distance, AirTime,
  (CASE WHEN DepDelay IS NULL THEN NULL WHEN DepDelay <= 0 THEN 0 WHEN DepDelay <= 15 THEN 1 WHEN DepDelay <= 30 THEN 2 WHEN DepDelay <= 60 THEN 3 WHEN DepDelay <= 120 THEN 4 ELSE 5 END)::INTEGER AS dep_delay_bin,
  (CASE WHEN Distance IS NULL THEN NULL WHEN Distance <= 250 THEN 0 WHEN Distance <= 500 THEN 1 WHEN Distance <= 1000 THEN 2 WHEN Distance <= 1500 THEN 3 WHEN Distance <= 2500 THEN 4 ELSE 5 END)::INTEGER AS distance_bin,
  (CASE WHEN AirTime IS NULL THEN NULL WHEN AirTime <= 60 THEN 0 WHEN AirTime <= 90 THEN 1 WHEN AirTime <= 120 THEN 2 WHEN AirTime <= 180 THEN 3 WHEN AirTime <= 240 THEN 4 WHEN AirTime <= 360 THEN 5 ELSE 6 END)::INTEGER AS air_time_bin
FROM flights
