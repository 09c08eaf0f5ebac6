-- Box-plot numbers of delay, distance and elapsed-time columns.
SELECT 'DepDelay' AS column_name, q1, median, q3,
  (SELECT min(DepDelay) FROM flights WHERE DepDelay >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(DepDelay) FROM flights WHERE DepDelay <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM flights WHERE DepDelay < q1 - 1.5 * (q3 - q1) OR DepDelay > q3 + 1.5 * (q3 - q1))::BIGINT AS fliers
FROM (SELECT quantile_cont(DepDelay, 0.25) AS q1, quantile_cont(DepDelay, 0.5) AS median, quantile_cont(DepDelay, 0.75) AS q3 FROM flights)
UNION ALL SELECT 'ArrDelay' AS column_name, q1, median, q3,
  (SELECT min(ArrDelay) FROM flights WHERE ArrDelay >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(ArrDelay) FROM flights WHERE ArrDelay <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM flights WHERE ArrDelay < q1 - 1.5 * (q3 - q1) OR ArrDelay > q3 + 1.5 * (q3 - q1))::BIGINT AS fliers
FROM (SELECT quantile_cont(ArrDelay, 0.25) AS q1, quantile_cont(ArrDelay, 0.5) AS median, quantile_cont(ArrDelay, 0.75) AS q3 FROM flights)
UNION ALL SELECT 'TaxiOut' AS column_name, q1, median, q3,
  (SELECT min(TaxiOut) FROM flights WHERE TaxiOut >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(TaxiOut) FROM flights WHERE TaxiOut <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM flights WHERE TaxiOut < q1 - 1.5 * (q3 - q1) OR TaxiOut > q3 + 1.5 * (q3 - q1))::BIGINT AS fliers
FROM (SELECT quantile_cont(TaxiOut, 0.25) AS q1, quantile_cont(TaxiOut, 0.5) AS median, quantile_cont(TaxiOut, 0.75) AS q3 FROM flights)
UNION ALL SELECT 'TaxiIn' AS column_name, q1, median, q3,
  (SELECT min(TaxiIn) FROM flights WHERE TaxiIn >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(TaxiIn) FROM flights WHERE TaxiIn <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM flights WHERE TaxiIn < q1 - 1.5 * (q3 - q1) OR TaxiIn > q3 + 1.5 * (q3 - q1))::BIGINT AS fliers
FROM (SELECT quantile_cont(TaxiIn, 0.25) AS q1, quantile_cont(TaxiIn, 0.5) AS median, quantile_cont(TaxiIn, 0.75) AS q3 FROM flights)
UNION ALL SELECT 'AirTime' AS column_name, q1, median, q3,
  (SELECT min(AirTime) FROM flights WHERE AirTime >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(AirTime) FROM flights WHERE AirTime <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM flights WHERE AirTime < q1 - 1.5 * (q3 - q1) OR AirTime > q3 + 1.5 * (q3 - q1))::BIGINT AS fliers
FROM (SELECT quantile_cont(AirTime, 0.25) AS q1, quantile_cont(AirTime, 0.5) AS median, quantile_cont(AirTime, 0.75) AS q3 FROM flights)
UNION ALL SELECT 'Distance' AS column_name, q1, median, q3,
  (SELECT min(Distance) FROM flights WHERE Distance >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(Distance) FROM flights WHERE Distance <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM flights WHERE Distance < q1 - 1.5 * (q3 - q1) OR Distance > q3 + 1.5 * (q3 - q1))::BIGINT AS fliers
FROM (SELECT quantile_cont(Distance, 0.25) AS q1, quantile_cont(Distance, 0.5) AS median, quantile_cont(Distance, 0.75) AS q3 FROM flights)
UNION ALL SELECT 'CRSElapsedTime' AS column_name, q1, median, q3,
  (SELECT min(CRSElapsedTime) FROM flights WHERE CRSElapsedTime >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(CRSElapsedTime) FROM flights WHERE CRSElapsedTime <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM flights WHERE CRSElapsedTime < q1 - 1.5 * (q3 - q1) OR CRSElapsedTime > q3 + 1.5 * (q3 - q1))::BIGINT AS fliers
FROM (SELECT quantile_cont(CRSElapsedTime, 0.25) AS q1, quantile_cont(CRSElapsedTime, 0.5) AS median, quantile_cont(CRSElapsedTime, 0.75) AS q3 FROM flights)
